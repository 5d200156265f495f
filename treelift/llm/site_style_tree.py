"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one tree of element paths. A node is unimportant if
it looks and reads the same on many pages (low entropy of the tags within it and of its
texts), if its text is made of links, or if it stands beside the site's main branch, the
deepest one with most of the text, and holds little next to it. What an element says of
its own purpose adds to that: menus, adverts and forms lose a full point of importance,
and articles gain one. Branches of low importance are cut from every page, and the rest is
the page's text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import join_hot, saved
from treelift.session import ship_package
from treelift.sources.tables import read_table

# A branch is cut below this importance. Presentation counts more, the more styles a node has.
LEAST_IMPORTANCE = 0.2
STYLE_DECAY = 0.9
# A site's main branch holds this share of its text outside links. A branch beside it is fully important with half as much text.
MAIN_SHARE = 0.6
SIDE_SHARE = 0.5
# What fewer than one in so many pages of a host have is no template; it bounds a host's list of cut branches.
TEMPLATE_PAGES = 50

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow within a block of text; all others begin and end one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
                   "sub sup time tt u var".split())
# Elements that end an open one of the same kind, and those that end an open paragraph.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table select body html div section article main aside nav".split())
# Elements whose text is no part of the page that a reader sees.
UNSEEN_TAGS = frozenset("head script style noscript template iframe object svg".split())
# Elements, roles and words in class names or ids that state a purpose beside the article.
ASIDE_TAGS = frozenset("nav footer aside form button select textarea dialog menu audio video canvas".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar toolbar".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                        "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related respond share sharing sidebar "
                        "social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3"))
UNSEEN, ASIDE, OPEN, ARTICLE = -2, -1, 0, 1
_WORDS = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")


def purpose(tag: str, attributes: dict[str, str | None], within: int) -> int:
    """UNSEEN, ASIDE, OPEN (it doesn't say) or ARTICLE for an element; ``within`` is its parent's purpose."""
    if within == UNSEEN or tag in UNSEEN_TAGS:
        return UNSEEN
    if within == ASIDE or tag in ASIDE_TAGS or (attributes.get("role") or "").lower() in ASIDE_ROLES or "hidden" in attributes:
        return ASIDE
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    # Names such as has-sidebar describe the page around the element.
    words = {word for name in names if not name.startswith(("has-", "with-", "no-")) for word in _WORDS.findall(name)}
    if tag not in ("html", "body") and words & ASIDE_WORDS or tag == "header" and within == OPEN:
        return ASIDE
    return ARTICLE if within == ARTICLE or tag in ARTICLE_TAGS else OPEN


class Block(NamedTuple):
    path: str  # one line for each element from the root on, with its class names; their digits count as equal
    role: int
    tags: str
    linked: int  # characters in links
    text: str


class PageBlocks(HTMLParser):
    """The text blocks of one page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, int]] = []
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.tags: list[str] = []
        self.in_link, self.linked = False, 0

    def flush(self) -> None:
        text = _SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            _, path, role = self.stack[-1] if self.stack else ("", "", 0)
            self.blocks.append(Block(path, role, " ".join(self.tags), min(self.linked, len(text)), text))
        # A link that is never closed ends with its block.
        self.text, self.tags, self.in_link, self.linked = [], [], False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        within = self.stack[-1][2] if self.stack else 0
        role = purpose(tag, attributes, within)
        if tag in VOID or tag in INLINE and role == within:
            if tag not in INLINE:
                self.text.append(" ")
            if self.tags[-1:] != [tag]:
                self.tags.append(tag)
            self.in_link |= tag == "a"
            return
        self.flush()
        if tag == "body":
            self.stack = [entry for entry in self.stack if entry[0] == "html"]
        elif tag not in INLINE:
            self.end({"p"} | SIBLINGS.get(tag, set()))
        _, path, within = self.stack[-1] if self.stack else ("", "", 0)
        name = _DIGITS.sub("0", " ".join(sorted((attributes.get("class") or "").split())))
        self.stack.append((tag, f"{path}\n{tag} {name}", purpose(tag, attributes, within)))
        self.in_link = tag == "a"

    def end(self, tags: set[str]) -> None:
        """End the innermost of ``tags`` that is open in the current scope."""
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in tags:
                del self.stack[at:]
                return
            if self.stack[at][0] in SCOPES:
                return

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if tag in INLINE and not any(entry[0] == tag for entry in self.stack[-1:]) or tag in VOID:
            return
        self.flush()
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] == tag:
                del self.stack[at:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.in_link:
            self.linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page; null has none."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


_PARSED = pa.struct([
    ("blocks", pa.list_(pa.struct([("path", pa.int64()), ("mark", pa.int64()), ("style", pa.int64()), ("role", pa.int32()), ("text", pa.string())]))),
    ("nodes", pa.list_(pa.struct([("path", pa.int64()), ("above", pa.list_(pa.int64())), ("role", pa.int32()), ("heading", pa.bool_()),
                                  ("size", pa.int64()), ("linked", pa.int64())])))])
_PARSED_SCHEMA = ("struct<blocks:array<struct<path:long,mark:long,style:long,role:int,text:string>>,"
                  "nodes:array<struct<path:long,above:array<long>,role:int,heading:boolean,size:long,linked:long>>>")


def _name(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - 2**63


def _parsed(pages: pa.Array, read_purposes: bool) -> pa.Array:
    """Each page's seen blocks, and its tree nodes that hold text, with the nodes above them from the root on."""
    chains: dict[tuple[str, int], list[int]] = {}
    out = []
    for html in pages:
        blocks, nodes = [], {}
        for block in page_blocks(html.as_py()):
            if block.role == UNSEEN:
                continue
            role = block.role if read_purposes else OPEN
            if (block.path, role) not in chains:
                parts = block.path.split("\n")
                # Ids and roles can give elements of one path different purposes.
                chains[block.path, role] = [*(_name("\n".join(parts[:n])) for n in range(2, len(parts))), _name(block.path, str(role))]
            above = chains[block.path, role]
            blocks.append((above[-1], _name(block.path, str(role), block.text), _name(block.tags), role, block.text))
            size, linked = nodes.get((block.path, role), (0, 0))
            nodes[block.path, role] = size + len(block.text), linked + block.linked
        out.append((blocks, [(chains[key][-1], chains[key], key[1], key[0].rpartition("\n")[2].split(" ")[0] in HEADINGS, *sizes) for key, sizes in nodes.items()]))
    return pa.array(out, _PARSED)


def standing(nodes: DataFrame) -> DataFrame:
    """How each node stands in its site, from 0 to 1: one row (host, path, standing).

    ``nodes`` has a row per page and node: host, path, above, role, heading, size and
    linked. The share of text outside links counts, and for nodes beside the site's main
    branch also how much text their own branch has next to it. A heading right beside the
    main branch counts as one of it.
    """
    sizes = nodes.groupBy("host", "path").agg(F.first("above").alias("above"), F.first("heading").alias("heading"), F.sum("size").alias("size"), F.sum("linked").alias("linked"),
                                              F.sum(F.when(F.col("role") >= OPEN, F.col("size") - F.col("linked")).otherwise(0)).alias("plain"))
    branches = (sizes.select("host", "above", "plain", F.posexplode("above").alias("depth", "branch")).groupBy("host", "branch", "depth")
                .agg(F.sum("plain").alias("plain"), F.max(F.col("depth") < F.size("above") - 1).alias("inner"), F.first(F.slice("above", 1, F.col("depth") + 1)).alias("chain")))
    site = sizes.groupBy("host").agg(F.sum("plain").alias("all"))
    most = (branches.where("inner").join(site, "host").where(F.col("plain") >= MAIN_SHARE * F.col("all"))
            .groupBy("host").agg(F.max_by(F.struct("chain", "plain"), "depth").alias("main")))
    beside = F.filter("above", lambda node: ~F.array_contains("main.chain", node))[0]
    inside = F.col("main").isNull() | F.array_contains("above", F.element_at("main.chain", -1)) | F.col("heading") & (beside == F.col("path"))
    placed = sizes.join(most, "host", "left").withColumn("branch", F.when(~inside, beside))
    share = F.least(F.lit(1.0), F.col("held") / F.greatest(F.lit(1), F.col("main.plain")) / SIDE_SHARE)
    return (placed.join(branches.select("host", "branch", F.col("plain").alias("held")), ["host", "branch"], "left")
            .select("host", "path", ((1 - F.col("linked") / F.col("size")) * F.coalesce(share, F.lit(1.0))).alias("standing")))


def cut_branches(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The style trees' branches of low importance: one row per host with ``cut``, the names of paths and texts.

    ``blocks`` has a row per text block: host, page, path, mark (path and text), style
    and role. ``page`` names what a page says, so that copies count once. ``nodes`` is
    described in ``standing``. A node that only one page has is as important as it says.
    """
    site = blocks.groupBy("host").agg(F.countDistinct("page").alias("host_pages"))
    paths = blocks.groupBy("host", "path").agg(F.countDistinct("page").alias("pages"), F.max("role").alias("role"))
    styles = (blocks.groupBy("host", "path", "style").agg(F.countDistinct("page").alias("shown"))
              .groupBy("host", "path").agg(F.count("*").alias("styles"), F.sum("shown").alias("all"), F.sum(F.col("shown") * F.log("shown")).alias("weighted")))
    texts = blocks.groupBy("host", "path", "mark").agg(F.countDistinct("page").alias("shown"))
    base = F.log(F.greatest("pages", F.lit(2)).cast("double"))
    one_page = F.col("pages") == 1
    known = (paths.join(styles, ["host", "path"]).join(standing(nodes), ["host", "path"]).join(site, "host")
             .withColumn("standing", F.when(one_page, 1.0).otherwise(F.col("standing")))
             .withColumn("presentation", F.when(one_page, 1.0).otherwise(F.least(F.lit(1.0), (F.log("all") - F.col("weighted") / F.col("all")) / base)))
             .withColumn("share", F.pow(F.lit(STYLE_DECAY), "styles")))
    entropy = (1 - F.col("share")) * F.col("presentation") + F.col("share") * F.when(one_page, 1.0).otherwise(1 - F.log("shown") / base)
    read = join_hot(texts, known, ["host", "path"], F.col("mark")).withColumn("importance", entropy * F.col("standing") + F.col("role"))
    low_paths = (read.groupBy("host", "path", "pages", "host_pages").agg(F.avg("importance").alias("importance"))
                 .where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") * TEMPLATE_PAGES >= F.col("host_pages"))))
    low_texts = (read.where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("shown") * TEMPLATE_PAGES >= F.col("host_pages")))
                 .select("host", "path", "mark").join(low_paths, ["host", "path"], "left_anti"))
    return (low_paths.select("host", F.col("path").alias("name")).union(low_texts.select("host", F.col("mark").alias("name")))
            .groupBy("host").agg(F.collect_set("name").alias("cut")))


def main_text(pages: DataFrame, read_purposes: bool = True) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Blocks of text are trimmed, white space within them becomes one space, and they
    are joined by one space in page order. A null or empty page has an empty text, and
    pages without a host form a site together. Pages of a host with the same texts
    outside the branches marked as menus, adverts and the like are copies, which don't
    make their text a template. Repeated rows and ids are kept, and other columns play
    no part. Without ``read_purposes``, the tree decides by itself, whatever elements say
    of their purpose; it then needs several pages of a site.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(html: pa.Array) -> pa.Array:
        return _parsed(html, read_purposes)

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    parsed = pages.select("page_id", "url", host.alias("host"), parse("html").alias("parsed")).select("page_id", "url", "host", "parsed.*")
    said = F.transform(F.filter("blocks", lambda b: b["role"] >= OPEN), lambda b: b["text"])
    parsed = saved(parsed.withColumn("page", F.xxhash64(said)), "blocks")
    cut = saved(cut_branches(parsed.select("host", "page", F.inline("blocks")).drop("text"), parsed.select("host", F.inline("nodes"))), "branches")
    # Rare branches are on no list, but can still say that they stand beside the article.
    cuts = F.coalesce("cut", F.array().cast("array<long>"))
    kept = F.filter("blocks", lambda b: (b["role"] >= OPEN) & ~F.array_contains("cuts", b["path"]) & ~F.array_contains("cuts", b["mark"]))
    joined = join_hot(parsed.drop("nodes"), cut, ["host"], F.col("page"), "left").withColumn("cuts", cuts)
    return joined.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text")).withColumn("n_chars", F.length("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_text(read_table(spark, folder, "pages"))
