"""Synthetic training data for the default block classifier, generated from hand-labelled common page layouts.

The classifier uses only structural features, so the templates are filled with placeholder words. ``{a-b}`` expands
to a to b words of boilerplate and ``{+a-b}`` to main text. ``[...]`` is repeated one to six times.
"""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LINKS_TEMPLATE = "<ul><li><a href=#>{1-3}</a></li>[<li><a href=#>{1-3}</a></li>]</ul>"
_TEASERS_TEMPLATE = (
    "<ul><li><a href=#>{3-14}</a></li>[<li><a href=#>{3-14}</a></li>]</ul>"
)
_ARTICLE_TEMPLATE = "<p>{+30-150}</p>[<p>{+1-200}</p>]<p>{+30-150}</p>"
_RICH_ARTICLE_TEMPLATE = (
    f"{_ARTICLE_TEMPLATE}<h2>{{+1-8}}</h2><p>{{+15-80}} <a href=#>{{+1-5}}</a> {{+1-20}}</p><ul>[<li>{{+1-20}}</li>]</ul>"
    "<blockquote>{+5-50}</blockquote><pre>{+3-60}</pre><p>{+1-5} <a href=#>{+1-5}</a></p>[<p>{+1-120}</p>]"
)

LAYOUTS = {
    "news article": (
        f"<header><h1>{{1-3}}</h1><nav>{_LINKS_TEMPLATE}</nav></header><div class=ad>{{2-60}}</div>"
        f"<article><h1>{{+1-14}}</h1>{_RICH_ARTICLE_TEMPLATE}</article>"
        f"<aside><p>{{5-90}}</p>{_TEASERS_TEMPLATE}</aside><footer>{{3-60}}</footer>"
    ),
    "short note": (
        f"<nav>{_LINKS_TEMPLATE}</nav><div>{{2-40}}</div><article><h1>{{+1-8}}</h1>[<p>{{+1-12}}</p>]</article><p>{{3-40}}</p>"
    ),
    "blog post with comments": (
        f"<div class=cookie-bar><p>{{15-60}}</p></div><main><article><header><h1>{{+2-12}}</h1></header>{_ARTICLE_TEMPLATE}"
        f"<div class=promo><p>{{5-50}}</p></div>[<p>{{+1-90}}</p>]{_TEASERS_TEMPLATE}<footer>{{2-12}}</footer></article>"
        "<section id=comments><h2>{1-2}</h2>[<article><p>{3-120}</p></article>]"
        "<form><p>{4-20}</p></form></section></main>"
    ),
    "article with unnamed surroundings": (
        f"<div>{_LINKS_TEMPLATE}</div><div><p>{{10-60}}</p></div><article><h1>{{+2-12}}</h1>{_ARTICLE_TEMPLATE}{_LINKS_TEMPLATE}</article>"
        "<div><h3>{1-3}</h3>[<div><p>{5-150}</p></div>]</div><div>{4-30}</div>"
    ),
    "manual page": (
        f"<div class=sidebar>{_LINKS_TEMPLATE}</div><main><nav>{_LINKS_TEMPLATE}</nav><h1>{{+1-6}}</h1>"
        "[<section><h2><a href=#>{+1-6}</a></h2><div>{+3-90}</div><p>{+3-60}</p></section>]"
        "<table>[<tr><td>{+1-3}</td><td>{+1-12}</td></tr>]</table></main><div>{3-25}</div>"
    ),
    "named divisions": (
        f"<div id=header>{{1-8}}</div><div class=menu>{_LINKS_TEMPLATE}</div><div class=notice>{{10-50}}</div><div id=content>"
        f"<h1>{{+1-14}}</h1>{_RICH_ARTICLE_TEMPLATE}<div class=advert>{{3-40}}</div><p>{{+1-90}}</p></div>"
        "<div class=comments>[<div><p>{3-120}</p></div>]</div>"
        "<div class=sidebar><p>{10-90}</p></div><div id=footer>{3-50}</div>"
    ),
    "post with unnamed surroundings": (
        f"<div>{_LINKS_TEMPLATE}</div><div>{{5-40}}</div><div class=post><h1>{{+1-12}}</h1><div>[<p>{{+1-150}}</p>]</div></div>"
        "<div>[<p>{5-90}</p>]</div><div>{3-30}</div>"
    ),
    "short content with unnamed surroundings": (
        f"<div>{_LINKS_TEMPLATE}</div><div id=content><h1>{{+1-12}}</h1>[<p>{{+1-60}}</p>]</div>"
        f"<div><p>{{5-90}}</p>{_LINKS_TEMPLATE}</div>"
    ),
    "wrapper around story and column": (
        f"<nav>{_LINKS_TEMPLATE}</nav><div class=site-content><div><h1>{{+1-12}}</h1>{_ARTICLE_TEMPLATE}{_ARTICLE_TEMPLATE}</div>"
        f"<div><h3>{{1-3}}</h3><p>{{5-50}}</p>{_TEASERS_TEMPLATE}</div></div><footer>{{3-40}}</footer>"
    ),
    "short page in unnamed divisions": (
        f"<div>{_LINKS_TEMPLATE}</div><div>{{5-40}}</div><div><h1>{{+1-10}}</h1>[<p>{{+1-80}}</p>]</div>"
        "<div>[<div><a href=#>{1-2}</a><p>{5-90}</p></div>]</div>"
        f"<div><p>{{5-50}}</p>{_LINKS_TEMPLATE}</div><div>{{3-30}}</div>"
    ),
    "short divisions with inserts": (
        f"<div>{_LINKS_TEMPLATE}</div><div>{{3-30}}</div><div><h1>{{+1-10}}</h1>[<div>{{+1-60}}</div>]"
        "<div class=ad>{2-80}</div>[<div>{+1-60}</div><p class=sponsored>{2-80}</p>]</div><div>{3-30}</div>"
    ),
    "article with inserts": (
        "<article><h1>{+1-10}</h1>[<p>{+1-150}</p><aside>{2-90}</aside>]"
        "<p><a href=#>{+1-8}</a></p>[<p>{+1-150}</p><div class=ad><h3>{1-4}</h3><p>{2-60}</p></div>]"
        "<form><h3>{1-6}</h3></form></article>"
    ),
    "story without a title": (
        f"<div>{_LINKS_TEMPLATE}</div><div>{{3-25}}</div><div>[<p>{{+1-150}}</p>]<p>{{+40-150}}</p>[<p>{{+1-150}}</p>]</div>"
        "<div>{3-25}</div>"
    ),
    "story between menus": f"<div>{_LINKS_TEMPLATE}</div><div>{_ARTICLE_TEMPLATE}</div><div>{_LINKS_TEMPLATE}</div>[<div>{{5-30}}</div>]",
    "divisions between menus": f"{_LINKS_TEMPLATE}<div><div>{{+20-150}}</div>[<div>{{+20-150}}</div>]</div>{_LINKS_TEMPLATE}{{10-60}}",
    "short page in named divisions": (
        f"<div class=nav>{_LINKS_TEMPLATE}</div><div><h1>{{+1-10}}</h1>[<p>{{+1-25}}</p>]</div><div class=footer>{{3-50}}</div>"
    ),
    "unnamed divisions": (
        f"<div><a href=#>{{1-3}}</a></div><div>{{2-9}}</div><div>{_LINKS_TEMPLATE}</div>"
        f"<div><h1>{{+1-14}}</h1>{_RICH_ARTICLE_TEMPLATE}{_LINKS_TEMPLATE}</div><div><h3>{{1-3}}</h3>{_TEASERS_TEMPLATE}</div>"
        "<div><p>{8-40} <a href=#>{1-3}</a></p></div><div><p>{3-25}</p></div>"
    ),
    "unnamed divisions with comments": (
        "<div>{8-35}</div><div>[<a href=#>{1-2}</a> ]</div>"
        f"<div><h1>{{+2-14}}</h1></div><div>{_ARTICLE_TEMPLATE}{_ARTICLE_TEMPLATE}</div>"
        "<div><h3>{1-2}</h3>[<div><div><a href=#>{1-2}</a> {1-4}</div><p>{3-50}</p></div>]</div><div>{3-25}</div>"
    ),
    "a division per paragraph": (
        f"<div>{_LINKS_TEMPLATE}</div>"
        "<div><h1>{+3-14}</h1>[<div>{+1-150}</div>]<div>{+30-150}</div></div>"
        f"<div>{_TEASERS_TEMPLATE}</div><div>{{3-20}}</div>"
    ),
    "table layout": (
        f"<table><tr><td>{{1-8}}</td></tr><tr><td>{_LINKS_TEMPLATE}</td>"
        "<td><h2>{+2-10}</h2>{+40-120}[<br><br>{+3-120}]</td>"
        "<td>{2-12}</td></tr><tr><td>{3-12} <a href=#>{1-2}</a></td></tr></table>"
    ),
    "one flat column": (
        f"<p>{{1-8}}</p>{_LINKS_TEMPLATE}<p>{{1-6}}</p>{_LINKS_TEMPLATE}<h1>{{+2-12}}</h1>{_RICH_ARTICLE_TEMPLATE}{_ARTICLE_TEMPLATE}"
        f"[<h3>{{1-4}}</h3>{_TEASERS_TEMPLATE}]<p>{{3-15}}</p>"
    ),
    "bare document": f"<p>[<a href=#>{{1-2}}</a> ]</p><h1>{{+1-10}}</h1>[<p>{{+1-150}}</p>]<hr>{_LINKS_TEMPLATE}",
    "article without a footer": f"<nav>{_LINKS_TEMPLATE}</nav><article><h1>{{+1-12}}</h1>[<p>{{+1-150}}</p>]</article>",
    "division without a footer": f"<div>{_LINKS_TEMPLATE}</div><div><h1>{{+1-12}}</h1>[<p>{{+1-150}}</p>]</div>",
    "sections without a footer": "<article><h1>{+1-12}</h1>[<section><h2>{+1-6}</h2><p>{+5-150}</p></section>]",
    "article between menus": f"{_LINKS_TEMPLATE}<article>[<p>{{+1-30}}</p>]</article>{_LINKS_TEMPLATE}",
    "fragment": "[<p>{+1-150}</p>][<div>{+1-150}</div>]",
    "plain text": "{+1-200}",
}


def generate_labelled_pages(
    spark: SparkSession, per_layout: int = 24, seed: int = 0
) -> DataFrame:
    """Generate ``per_layout`` pages of random length for each layout, with columns ``html`` and ``main_text``."""
    rng = random.Random(seed)
    pages = [
        _render_layout(layout, rng)
        for layout in LAYOUTS.values()
        for _ in range(per_layout)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pages))


def _render_layout(layout: str, rng: random.Random) -> dict[str, str]:
    main_text, word_ids = [], itertools.count()

    def fill_placeholder(match: re.Match) -> str:
        min_words = int(match["least"])
        max_words = int(match["most"])
        text = " ".join(
            [f"w{next(word_ids):03}"]
            * round(min_words * (max_words / min_words) ** rng.random())
        )
        main_text.extend([text] if match["main"] else [])
        return text

    expanded_layout = re.sub(
        r"\[(.*?)]", lambda match: match[1] * rng.randint(1, 6), layout
    )
    page = re.sub(
        r"\{(?P<main>\+?)(?P<least>\d+)-(?P<most>\d+)}",
        fill_placeholder,
        expanded_layout,
    )
    return {"html": page, "main_text": " ".join(main_text)}
