"""Page layouts for training: the same article in the containers that sites use."""

from __future__ import annotations

from html import escape

import numpy as np

# Elements and attribute words for the article.
ARTICLE = ["article", "main", "div content", "div post", "div entry", "div article body", "div story", "section main", "div text", "div page content", "div post body", "td content"]
# Elements and attribute words for what surrounds it.
AROUND = {
    "before": ["header", "nav", "div header", "div nav", "div menu", "ul menu", "div breadcrumbs", "div masthead", "div topbar", "form search", "div banner", "div cookie notice", "div notice", "div alert", "div login"],
    "beside": ["aside", "div sidebar", "div widget", "div related", "div promo", "div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div newsletter", "form subscribe", "div social", "div share", "div popular", "div recommended", "div tags"],
    "after": ["footer", "div footer", "div copyright", "div comments", "section comments", "ol comment list", "div comment", "div reply", "form comment", "div disqus", "div legal", "div links", "div pagination", "div bottom"],
}


def _open(spec: str, random: np.random.Generator) -> tuple[str, str]:
    tag, *words = spec.split()
    name = random.choice(["class", "id"])
    joined = random.choice(["-", "_", " "]).join(words)
    return f'<{tag} {name}="{joined}">' if words else f"<{tag}>", f"</{tag}>"


def _aside(spec: str, texts: list[str], random: np.random.Generator) -> str:
    start, end = _open(spec, random)
    picked = [escape(texts[int(i)]) for i in random.integers(0, len(texts), random.integers(1, 8))]
    kind = random.integers(0, 4)
    if kind == 0:
        inside = "<ul>" + "".join(f'<li><a href="/">{t[:40]}</a></li>' for t in picked) + "</ul>"
    elif kind == 1:
        inside = picked[0]
    elif kind == 2:
        inside = "".join(f"<p>{t}</p>" for t in picked)
    else:
        inside = f"<h3>{picked[0][:40]}</h3>" + "".join(f"<div><p>{t}</p></div>" for t in picked[1:])
    return start + inside + end


def lay_out(article: list[str], asides: list[str], random: np.random.Generator) -> str:
    """A page around ``article``, whose blocks begin with the sign \\x02."""
    pick = lambda where, most: [_aside(str(random.choice(AROUND[where])), [*asides, *article], random) for _ in range(random.integers(0, most + 1))]
    blocks = []
    for n, text in enumerate(article[: random.integers(1, len(article) + 1)]):
        tag = "h1" if n == 0 and random.random() < 0.7 else str(random.choice(["p"] * 12 + ["h2", "blockquote", "li", "div", "pre"]))
        if random.random() < 0.25:  # articles have short paragraphs too
            text = " ".join(text.split()[: random.integers(1, 6)])
        block = f"<{tag}>\x02{escape(text)}</{tag}>"
        blocks.append(f"<ul>{block}</ul>" if tag == "li" else block)
        if random.random() < 0.06:
            blocks += pick("beside", 1)
    if random.random() < 0.2:
        blocks = [f"<header>{blocks[0]}</header>", *blocks[1:]]
    if random.random() < 0.3:
        blocks += pick("after", 2)
    start, end = _open(str(random.choice(ARTICLE)), random)
    body = start + "".join(blocks) + end
    beside = pick("beside", 3)
    cut = random.integers(0, len(beside) + 1)
    body = "".join([*pick("before", 4), *beside[:cut], body, *beside[cut:], *pick("after", 4)])
    for _ in range(random.integers(0, 3)):
        body = f'<div class="{random.choice(["wrapper", "container", "page", "row", "site"])}">{body}</div>'
    return f"<html><body>{body}</body></html>"
