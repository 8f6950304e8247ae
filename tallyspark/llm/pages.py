"""Extract the main text of web pages by rules on their blocks, in two passes.

The first pass judges each block by itself.  Menus, adverts and the like are known
by their elements and class names, or by most of their letters being links.  Long
blocks are text if enough of their words are stop words, and short ones stay
undecided.  In the second pass an undecided block takes the label of the nearest
decided one.  Blocks of an ``article`` or ``main`` element are compared only with
each other, and their long blocks need no stop words.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters from which on a block is judged by its own words.
LONG = 70
#: Share of stop words that a long block of running text reaches.
STOP_WORDS = 0.15
#: Share of linked characters above which a block is a menu.
LINKED = 0.5

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset("""
a an and are as at be been but by can for from had has have he her his i if in is it its my no not of on or our she so
that the their them there they this to was we were what when which who will with would you your
aber als am auch auf aus bei das dass dem den der des die durch ein eine einen er es für haben ich im ist mit nach nicht
noch nur oder sein sich sie sind über um und uns vom von vor war wenn werden wie wird wir zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou par pas plus pour qu que
qui sa se ses son sont sur un une vous
al como con del el ella ellos era esta este fue ha hay las lo los más muy para pero por porque sin sobre su sus también
una uno y ya
che con da degli dei della di gli il le nel non per più sono ma anche
ao com das dos em foi mais mas na nas no nos não o os ou pela pelo são uma
bij dat deze dit door een het hij maar met naar niet ook te uit van voor waren zijn
""".split())

#: Elements that end the block before them; all others are inline.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead
tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an equal one closes.
REPEATING = frozenset("dd dt li option p td th tr".split())
#: Elements that never hold main text.
ASIDE = frozenset("aside button canvas dialog footer form head menu nav noscript object select svg template".split())
#: Words in class names, ids and roles of such parts.
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary|
    contentinfo|consent|cookies?|copyright|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|
    related|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|teasers?|toolbar|widget)(?:$|[\s_-])""", re.I | re.X)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/"']|$)""", re.I)

#: Comments, elements with raw text, tags and other markup.  Markup that never ends runs to the end of the page.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(script|style|textarea|title|iframe|noembed|noframes|xmp)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)>?
    |<[!?/][^>]*+>?""", re.I | re.S | re.X)


@dataclass
class Block:
    """A piece of running text, what surrounds it, and whether it is main text (None: undecided)."""

    aside: bool
    article: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    kept: bool | None = None


def _is_aside(tag: str, attributes: str, article: int) -> bool:
    if tag in ASIDE or (tag == "header" and not article):
        return True
    if tag in ("html", "body", "main") or not attributes.strip():
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or ASIDE_NAMES.search("".join(values)):
            return True
    return False


def page_blocks(page: str) -> list[Block]:
    """The page's blocks in order, white space joined and character references decoded; none is empty."""
    blocks, stack, open_tags = [Block(False, 0, False)], [("", False, 0)], {}
    linked, articles, last = False, 0, 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text) if linked else 0

    def close(tag: str) -> None:
        while open_tags.get(tag):
            top = stack.pop()[0]
            open_tags[top] -= 1
            if top == tag:
                break

    for markup in MARKUP.finditer(page):
        add(html.unescape(page[last:markup.start()]))
        last = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            linked = not markup["end"]
        elif tag == "br":
            add(" ")
        if tag not in BLOCKS and tag not in ASIDE:
            continue
        if markup["end"]:
            close(tag)
        elif tag not in VOID:
            if stack[-1][0] == "p" or (stack[-1][0] == tag and tag in REPEATING):
                close(stack[-1][0])
            if tag == "body":
                close("head")
            _, aside, article = stack[-1]
            aside = aside or _is_aside(tag, markup["attributes"], article)
            if tag in ("article", "main") and not aside:
                articles += 1
                article = articles
            stack.append((tag, aside, article))
            open_tags[tag] = open_tags.get(tag, 0) + 1
        _, aside, article = stack[-1]
        blocks.append(Block(aside, article, tag[0] == "h" and tag[1:].isdigit() and not markup["end"]))
    add(html.unescape(page[last:]))
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return [b for b in blocks if b.text]


def stop_word_share(text: str) -> float:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in FUNCTION_WORDS for w in words) / max(len(words), 1)


def label_blocks(blocks: list[Block]) -> list[Block]:
    """Set ``kept`` of every block."""
    foreign = []
    for block in blocks:
        if block.aside or block.linked > LINKED * len(block.text):
            block.kept = False
        elif len(block.text) >= LONG:
            block.kept = block.article > 0 or stop_word_share(block.text) >= STOP_WORDS
            if not block.kept:
                foreign.append(block)
    if not any(b.kept for b in blocks):
        for block in foreign:  # a page in another language
            block.kept = True

    groups: dict[int, list[Block]] = {}
    for block in blocks:
        if not (block.article and block.aside):
            groups.setdefault(block.article, []).append(block)
    for near in groups.values():
        places = [i for i, b in enumerate(near) if b.kept is not None]
        before = after = 0
        labels = [b.kept for b in near]
        for i, block in enumerate(near):
            while after < len(places) and places[after] < i:
                before, after = after, after + 1
            if block.kept is not None:
                continue
            found = [(abs(places[p] - i), labels[places[p]]) for p in {before, after} if p < len(places)]
            nearest = {label for distance, label in found if distance == min(found)[0]}
            whole = block.heading or block.text[-1] in ".!?…:"
            block.kept = nearest.pop() if len(nearest) == 1 else whole or not found
    return blocks


def extract(page: str | None) -> str:
    """The main text of a page, a line for each block; empty if it has none."""
    return "\n".join(b.text for b in label_blocks(page_blocks(page or "")) if b.kept)


@F.pandas_udf(T.StringType())
def main_text(pages: pd.Series) -> pd.Series:
    return pd.Series([extract(p) for p in pages], dtype=object)


def page_texts(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars``, its code points, to ``page_id, url, html`` rows, without ``html``.

    Null and empty pages have an empty text.  Every row is kept and judged by
    itself, repeated and null ids included; other columns are left out.
    """
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
