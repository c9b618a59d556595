"""Labelled web pages to learn from.

The pages are composed from layouts that web sites use: wrappers with telling
or mute names, navigation, side columns, notices, adverts, forms and reader
comments in varying places.  Elements carry ``data-main`` to say whether their
text is main text; elements without it are labelled like their parent.
"""

from __future__ import annotations

import random
import re

WRAPPERS = (
    "<article {m}>", "<main {m}>", '<div class="content" {m}>', '<div class="post-body" {m}>', '<div id="story" {m}>', "<div {m}>", "<section {m}>",
    '<div class="entry-content" {m}>', '<article class="post" {m}>', '<div role="main" {m}>', '<td class="text" {m}>',
)
CLUTTER = (
    '<div class="ad">{s}</div>', '<div class="advertisement"><p>{s}</p></div>', "<aside><h3>{t}</h3><p>{s}</p>{l}</aside>", '<div class="sidebar"><h4>{t}</h4>{l}</div>',
    '<div id="cookie-notice"><p>{s} {s}</p><a href="#">{t}</a></div>', '<div class="newsletter"><p>{s}</p><form><input name="q">{t}</form></div>',
    '<form action="/search"><label>{t}</label><input name="q"><button>{t}</button></form>', '<form method="post"><p>{s}</p><label>{t}</label><input name="email"></form>',
    '<div class="share">{l}</div>', '<div class="related"><h3>{t}</h3>{l}</div>', '<ul class="breadcrumbs"><li><a href="/">{t}</a></li></ul>',
    '<div class="promo"><p>{s}</p></div>', '<div class="gdpr consent">{s} {s}</div>', "<div>{l}</div>", '<div class="sponsored"><p>{s}</p><p>{s}</p></div>',
)
COMMENTS = ('<section id="comments"><h2>{t}</h2>{c}</section>', '<div class="comments">{c}</div>', '<ol class="comment-list">{c}</ol>', '<div id="disqus-thread">{c}</div>')
HEADERS = ("<header><h1>{t}</h1>{l}</header>", "<nav>{l}</nav>", '<div id="header"><a href="/">{t}</a></div>', '<div class="menu">{l}</div>', '<div class="navbar">{l}</div>')
#: Parts of main text other than paragraphs.
PARTS = (
    "<h2>{t}</h2>", "<ul><li>{s}</li><li>{s}</li></ul>", "<blockquote>{s}</blockquote>", '<figure><img src="a.png"><figcaption>{s}</figcaption></figure>',
    '<h2>{t}</h2><ol class="sources"><li><a href="/">{s}</a></li><li><a href="/">{s}</a></li><li><a href="/">{s}</a></li></ol>', "<h3>{t}</h3>{l}", "<table><tr><td>{t}</td><td>{s}</td></tr></table>",
)
FOOTERS = ("<footer>&copy; {s}</footer>", '<div id="footer"><p>{s}</p>{l}</div>', "<footer>{l}<p>{s}</p></footer>", '<div class="footer">{s}</div>')


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choices("aeioulnrstdm", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most))]
    marks = [w + draw.choice(("", "", "", "", "", ",", ".")) for w in words]
    return " ".join(marks).capitalize() + "."


def _filled(draw: random.Random, pattern: str) -> str:
    links = "<ul>" + "".join(f'<li><a href="/">{_words(draw, 1, 4)}</a></li>' for _ in range(draw.randint(2, 9))) + "</ul>"
    remarks = "".join(f'<div class="comment"><b>{_words(draw, 1, 2)}</b><p>{_words(draw, 3, 60)}</p></div>' for _ in range(draw.randint(1, 6)))
    return pattern.format(t=_words(draw, 1, 4), s=_words(draw, 3, 25), l=links, c=remarks, m='data-main="1"')


def labelled_page(number: int) -> str:
    """The page of this number; the same number gives the same page."""
    draw = random.Random(number)
    clutter = lambda most: [_filled(draw, draw.choice(CLUTTER)).replace(">", ' data-main="0">', 1) for _ in range(draw.randint(0, most))]
    size = draw.choice((1, 2, 4, 10, 30))
    blocks = [f"<p>{_words(draw, 2, draw.choice((8, 40, 150)))}</p>" for _ in range(draw.randint(1, size))]
    for extra in (*(_filled(draw, part) for part in draw.sample(PARTS, 4)), *clutter(1)):
        if draw.random() < 0.4:
            blocks.insert(draw.randint(0, len(blocks)), extra)
    wrapper = draw.choice(WRAPPERS).format(m='data-main="1"')
    remarks = [_filled(draw, draw.choice(COMMENTS)).replace(">", ' data-main="0">', 1)] if draw.random() < 0.4 else []
    inside = draw.random() < 0.5
    main = [wrapper, f"<h1>{_words(draw, 2, 10)}</h1>" * draw.randint(0, 1), *blocks, *remarks[:inside], f"</{wrapper[1:].split()[0].rstrip('>')}>"]
    outer = draw.choice(("{}", "<div>{}</div>", '<div id="page"><div class="wrapper">{}</div></div>'))
    heads = [_filled(draw, h) for h in draw.sample(HEADERS, draw.randint(0, 3))]
    parts = [*heads, *clutter(2), *main, *remarks[inside:], *clutter(2), *[_filled(draw, f) for f in draw.sample(FOOTERS, draw.randint(0, 1))]]
    body = outer.format("".join(parts))
    if draw.random() < 0.2:  # some servers put the whole page into one form
        inner = re.sub(r"<(/?)form\b", r"<\1div", body)  # forms do not nest
        body = f'<form method="post" action="/page" id="{draw.choice(("form1", "aspnetForm", "main"))}"><input type="hidden" name="state">{inner}</form>'
    return f"<html><head><title>{_words(draw, 2, 6)}</title></head><body>{body}</body></html>"
