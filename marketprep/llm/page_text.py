"""The main text of web pages, without the template of their site.

Each page is cut into text blocks, and every container element on it is
hashed with all that it holds.  Containers that recur on many pages of a host,
or of one section of it, are template and are deleted.  What a page marks as something else than
its article (menus, adverts, forms, reader comments ...) is left out as well,
for pages whose host has too few others to compare with.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, stored, text_batches

#: A container is template when this many pages of the host, or of a section of
#: it, with different articles hold it, and this share of all pages there.
RECURRING_PAGES = 10
RECURRING_SHARE = 0.05

#: An unquoted "<" ends the search for a tag's end, so that a page of unclosed tags takes no longer than others.
ATTRIBUTES = r"""(?:[^'"<>]|"[^"]*+"|'[^']*+')*+"""
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?"
    rf"|<(/?)([a-z][^\s/<>]*+)({ATTRIBUTES})>",
    re.DOTALL | re.IGNORECASE,
)
LABELS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
#: The first part of the path names the section.
SECTION = r"^[^/?#]*//[^/?#]*/([^/?#]*)"

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CONTAINERS = set("aside div dl fieldset footer form header menu nav ol section table ul".split())
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose class, id or role speaks of the whole page or article (``no-sidebar``), not of their own part in it.
UNLABELLED = {"html", "body", *MAIN, *HEADINGS}
#: Elements, and words in class, id or role, that are not the article.
ASIDE = set("aside button dialog footer form head header menu nav object select svg template".split())
ASIDE_LABELS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form header masthead menu modal nav navbar navigation newsletter notice popup promo replies respond share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Whole names in class, id or role that are not the article, though their words may stand in names of its parts (``related-work``).
ASIDE_NAMES = set("related related-articles related-content related-links related-news related-posts related-stories".split())
#: First words of names that tell how an element is laid out beside others.
LAYOUT = {"has", "hide", "no", "with", "without"}
#: Elements whose start ends an open one of the same name.
SELF_ENDING = set("dd dt li option td th tr".split())


class Element:
    """An open element: whether it or one around it is aside or main, whether
    headings in it are aside, and the hash of what it has held so far."""

    __slots__ = ("tag", "aside", "main", "untitled", "hash", "blocks", "prose")

    def __init__(self, tag: str, aside: bool, main: bool, untitled: bool):
        self.tag, self.aside, self.main, self.untitled = tag, aside, main, untitled
        self.hash = xxhash.xxh64(tag)
        self.blocks, self.prose = [], False


class Block:
    __slots__ = ("text", "aside", "main", "marks")

    def __init__(self, text: str, around: Element):
        self.text, self.aside, self.main, self.marks = text, around.aside, around.main, []


def names_aside(attributes: str) -> bool:
    """Whether class, id or role of an element say that it is not the article."""
    for label in LABELS.findall(attributes):
        for name in label.lower().strip("\"'").split():
            words = re.findall("[a-z]+", name)
            if name in ASIDE_NAMES or words and words[0] not in LAYOUT and not ASIDE_LABELS.isdisjoint(words):
                return True
    return False


def page_blocks(page: str) -> tuple[list[Block], list[int]]:
    """Text blocks in page order, each with the hashes of the containers that
    could be deleted with it, and the hashes of all containers."""
    top = Element("", False, False, False)
    stack, blocks, containers, pieces = [top], [], [], []

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(text, stack[-1]))
            stack[-1].blocks.append(blocks[-1])
            stack[-1].hash.update(text)

    def close() -> None:
        done = stack.pop()
        around = stack[-1]
        if done.tag in CONTAINERS:
            mark = done.hash.intdigest() - 2**63
            containers.append(mark)
            if not (done.main and done.prose):  # paragraphs of an article are no template
                for block in done.blocks:
                    block.marks.append(mark)
        around.hash.update(done.hash.digest())
        around.blocks += done.blocks
        around.prose |= done.prose

    at = 0
    for token in TOKENS.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE and not LABELS.search(token[4]):
            continue
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag not in INLINE:
            flush()
        if tag == "p":
            stack[-1].prose = True
        elif token[2]:
            if any(e.tag == tag for e in reversed(stack)):
                flush()
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag != "hr" and not token[4].endswith("/"):
            if tag in SELF_ENDING and stack[-1].tag == tag:
                close()
            around = stack[-1]
            # An article within an article is a comment, if it is named so.
            labelled = tag not in UNLABELLED or tag == "article" and around.main
            aside = tag in ASIDE or labelled and names_aside(token[4])
            if aside and tag in INLINE:
                flush()
            # The header of an article holds its title.
            untitled = around.untitled or aside and not (tag == "header" and around.main)
            hidden = untitled if tag in HEADINGS else around.aside or aside
            stack.append(Element(tag, hidden, around.main or tag in MAIN and not aside, untitled))
    pieces.append(page[at:])
    flush()
    while len(stack) > 1:
        close()
    return blocks, containers


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("text", pa.string()), ("marks", pa.list_(pa.int64()))])
    for batch, pages in text_batches(batches, "html"):
        articles, containers, digests = [], [], []
        for page in pages:
            blocks, found = page_blocks(page)
            inside = [b for b in blocks if b.main and not b.aside]
            kept = inside or [b for b in blocks if not b.aside]
            articles.append([{"text": b.text, "marks": b.marks} for b in kept])
            containers.append(sorted(set(found)))
            digests.append(xxhash.xxh64("\n".join(b.text for b in kept)).intdigest() - 2**63)
        columns = [batch.column("row"), pa.array(articles, pa.list_(block)), pa.array(containers, pa.list_(pa.int64())), pa.array(digests, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), *columns], ["id", "url", "row", "blocks", "containers", "article"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id and url, and ``text``, the blocks of its
    article joined by blank lines (empty if there is none).

    A null page counts as empty; pages without a host have no template;
    repeated rows stay repeated; other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"), F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, url string, row bigint, blocks array<struct<text:string,marks:array<bigint>>>, containers array<bigint>, article bigint"
    host = F.lower(F.regexp_extract("url", HOST, 1))
    parsed = stored(rows.mapInArrow(_parse, schema).withColumn("host", host), "page-blocks")

    # Every page counts for its host and for its section, whatever their sizes.
    sites = F.array(F.xxhash64("host"), F.xxhash64("host", F.regexp_extract("url", SECTION, 1)))
    named = parsed.where("host <> ''").withColumn("site", F.explode(sites))
    sizes = named.groupBy("site").agg(F.count("*").alias("pages"))
    seen = named.select("site", "article", F.explode("containers").alias("mark"))
    # Copies of one article hold the same containers; they count as one page.
    often = seen.groupBy("site", "mark", "article").agg(F.count("*").alias("n")).groupBy("site", "mark").agg(F.count("*").alias("articles"), F.sum("n").alias("n"))
    template = often.join(sizes, "site").where((F.col("articles") >= RECURRING_PAGES) & (F.col("n") >= RECURRING_SHARE * F.col("pages"))).select("site", "mark")
    # Only pages whose article holds containers can lose some of it.
    plain = F.size(F.flatten("blocks.marks")) <= 0
    marks = named.where(~plain).select("row", "site", F.explode(F.array_distinct(F.flatten("blocks.marks"))).alias("mark"))
    deleted = marks.join(template, ["site", "mark"]).groupBy("row").agg(F.collect_set("mark").alias("deleted"))

    gone = F.coalesce("deleted", F.array().cast("array<bigint>"))
    kept = F.filter("blocks", lambda block: ~F.arrays_overlap(block["marks"], gone))
    text = F.array_join(F.transform(kept, lambda block: block["text"]), "\n\n")
    found = parsed.where(~plain).join(deleted, "row", "left").select("id", "url", text.alias("text"))
    found = found.unionAll(parsed.where(plain).select("id", "url", F.array_join("blocks.text", "\n\n")))
    return found.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_texts(corpus_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
