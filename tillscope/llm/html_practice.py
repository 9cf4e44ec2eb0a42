"""Synthetic labelled pages in common layouts, filled with placeholder text.

Crawled pages can only be labelled automatically if they mark up their article, and give no labels for boilerplate in it.
Synthetic pages cover the gaps: layouts without such markup, misleading names, and in-article adverts or comments.
"""

import random
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm.html_extraction import LABELLED_PAGE_SCHEMA

# In these templates, ⟦ and ⟧ delimit the main content, and ✗ precedes a boilerplate element inside it.
ARTICLE_TEMPLATES = (
    "<article>⟦{title}{text}⟧</article>",
    "<article>⟦<header>{title}</header><div class=entry-content>{text}⟧</div>{furniture}</article>",
    "<article class='post {misleading}'>⟦{title}{text}⟧</article>",
    "<div>⟦<h1>{few}</h1><article class='post {misleading}'>{text}⟧</article></div>",
    "⟦<h1>{few}</h1><article>{text}⟧</article>",
    "<main>⟦{title}{text}⟧</main>",
    "<main>{furniture}<article>⟦{title}{text}⟧</article>{clutter}</main>",
    "<div class=post-content>⟦{title}{text}⟧</div>",
    "<div id=content>⟦{title}<div>{text}⟧</div></div>",
    "<div>⟦<h1>{few}</h1>{text}⟧</div>",
    "<div>⟦<h1>{few}</h1><div>{text}⟧</div></div>",
    "<div>⟦<h1>{few}</h1><p>{some}<div class=story-body>{text}⟧</div></div>",
    "<div>⟦<h1>{few}</h1><div class=part>{text}</div><div class=part>{text}⟧</div></div>",
    "<div>⟦{title}<p>{many}</p>{text}⟧</div>",
    "<table><tr><td>{links}<td>⟦{many}<br>{text}⟧<tr><td>{few}</table>",
    "⟦{title}<p>{many}</p>{text}⟧",
)
FRAGMENT_TEMPLATES = {
    "title": ("<h1>{few}</h1>", "<h1>{few}</h1>", "<h2>{few}</h2>", ""),
    "text": (
        "<p>{some}</p>",
        "<p>{many}</p>{blocks}",
        "<p>{many}</p>{blocks}{blocks}",
        "{many}<br>{some}<br>{few}",
        "<div>{many}</div><div>{some}</div><div>{few}</div>",
        "<p>{many}{blocks}{blocks}{blocks}",
    ),
    "blocks": (
        "<p>{some}</p>",
        "<p>{few}</p>",
        "<p>{some}{link}<b>{few}</b></p>",
        "✗{furniture}<p>{few}</p>",
        "<ul><li>{few}<li>{some}</ul>",
        "<blockquote>{some}</blockquote>",
        "<table><tr><td>{few}<td>{few}</table>",
        "<section id={topic}><h2>{few}</h2><p>{some}</section>",
        "<h2 id={topic}>{few}</h2><p>{many}</p>",
        "<h3><span id={topic}>{few}</span></h3><p>{some}</p>",
        "<div class=figure><p>{few}</div><p>{some}</p>",
    ),
    "furniture": (
        "<nav>{links}</nav>",
        "{links}",
        "<aside><h2>{few}</h2><p>{any}</aside>",
        "<footer>{any}</footer>",
        "<form>{some}<button>{few}</button></form>",
        "<p hidden>{any}</p>",
        "<div class={name}>{any}</div>",
        "<div class={name}><h3>{few}</h3><p>{any}</div>",
        "<section id=comments><h2>{few}</h2>{remark}{remark}</section>",
        "<div class=comments><article><p>{any}</article><article><p>{any}</article></div>",
        "<div id={name}>{some}</div>",
    ),
    "top": (
        "",
        "{furniture}",
        "<header><h1>{few}</h1>{links}</header>",
        "<header><h1>{few}</h1></header>",
        "<div id=header>{some}</div>",
        "{furniture}{furniture}",
        "<div>{some}</div>",
        "<p>{some}</p>{furniture}",
    ),
    "clutter": (
        "",
        "",
        "{furniture}",
        "{furniture}{furniture}",
        "<div>{some}</div>",
        "<div><p>{any}</div>",
        "<div>{remark}{remark}{remark}</div>",
        "{remark}{remark}",
        "<article><h2>{few}</h2><p>{some}</article>",
        "{furniture}{some}",
    ),
    "remark": ("<div><b>{few}</b><p>{some}</p></div>",),
    "links": (
        "<ul><li>{link}<li>{link}<li>{link}<li>{link}</ul>",
        "<div>{link}{link}{link}</div>",
    ),
    "link": ("<a>{few}</a>",),
    "any": ("{few}", "{some}", "{some}", "{many}{many}"),
    "name": ("ad", "sidebar", "cookie-notice", "share-bar"),
    "topic": ("copyright-law", "sharing"),
    "misleading": ("", "ads-on", "sidebar-left", "social-theme"),
}
WRAPPER_TEMPLATES = (
    "<div>{page}</div>",
    "<form>{page}</form>",
    "{top}<div class='page {misleading}'>{page}</div>",
)
LAYOUT_TEMPLATES = ("{page}",) * 5 + WRAPPER_TEMPLATES
WORD_COUNT_RANGES = {"few": (1, 6), "some": (8, 30), "many": (40, 120)}


def generate_synthetic_pages(
    n_pages: int, article_templates: Sequence[str] = ARTICLE_TEMPLATES, seed: int = 0
) -> Iterator[tuple]:
    """Yield rows matching `LABELLED_PAGE_SCHEMA`. The output is deterministic for the same arguments."""
    rng = random.Random(seed)

    def fill_placeholder(match: re.Match) -> str:
        return (
            "x " * rng.randint(*WORD_COUNT_RANGES[match[1]])
            if match[1] in WORD_COUNT_RANGES
            else render_template(rng.choice(FRAGMENT_TEMPLATES[match[1]]))
        )

    def render_template(template: str) -> str:
        return re.sub(r"\{(\w+)\}", fill_placeholder, template)

    for page_index in range(n_pages):
        # In every fifty pages, one has plain-text content and one has no main content.
        page_template = (
            "⟦{any}⟧"
            if page_index % 50 == 0
            else f"{{top}}{rng.choice(article_templates)}{{clutter}}"
        )
        annotated_html = render_template(
            rng.choice(LAYOUT_TEMPLATES).replace("{page}", page_template)
            if page_index % 50 != 1
            else "{furniture}⟦⟧"
        )
        start, *boilerplate_offsets, end = (
            marker.start() - i
            for i, marker in enumerate(re.finditer("[⟦✗⟧]", annotated_html))
        )
        yield re.sub("[⟦✗⟧]", "", annotated_html), start, end, boilerplate_offsets


def build_labelled_pages(spark: SparkSession, n_pages: int = 4000) -> DataFrame:
    """Return the output of `generate_synthetic_pages` as a training DataFrame for `fit_weights`."""
    return spark.createDataFrame(
        list(generate_synthetic_pages(n_pages)), LABELLED_PAGE_SCHEMA
    )
