"""Main text of web pages, by wrappers learned from the pages of each host.

Every page becomes a tree of containers with text blocks in them.  The trees of a host
are aligned with the tree of one of its pages by simple tree matching, so that blocks in
the same place share a slot.  Text that stays the same in its slot while the pages
differ is the host's template; what varies is content.  Pages travel as outlines of
hashes; their texts are only shuffled if much of a large corpus is template.
"""
import json
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.markup import Page
from refundlens.llm.storage import written
from refundlens.sources.tables import load_tables

LEAST_PAGES = 5
CONSTANT = 0.6


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def children(tree) -> list:
    """Numbers of each container's child containers, in page order."""
    under = [[] for _ in tree]
    for node, (parent, _) in enumerate(tree[1:], 1):
        under[parent].append(node)
    return under


def matches(left, right) -> dict:
    """Simple tree matching: the largest mapping of containers that keeps tags, parents and order."""
    below, beside = children(left), children(right)

    def match(a: int, b: int):
        """Size of the best mapping of the subtrees of a and b, and its pairs as nested tuples."""
        best = [(0, None)] * (len(beside[b]) + 1)
        for x in below[a]:
            row = [(0, None)]
            for k, y in enumerate(beside[b]):
                found = max(row[k], best[k + 1], key=lambda m: m[0])
                if left[x][1] == right[y][1]:
                    size, pairs = match(x, y)
                    if best[k][0] + size > found[0]:
                        found = best[k][0] + size, (best[k][1], pairs)
                row.append(found)
            best = row
        return best[-1][0] + 1, (a, b, best[-1][1])

    pairs, todo = {}, [match(0, 0)[1]]
    while todo:
        item = todo.pop()
        if item and isinstance(item[0], int):
            pairs[item[0]] = item[1]
            todo.append(item[2])
        elif item:
            todo.extend(item)
    return pairs


def slots(tree, reference) -> list:
    """A number for the place of each container, the same on all pages that agree with the reference there."""
    pairs, names = matches(tree, reference), []
    for node, (parent, tag) in enumerate(tree):
        names.append(f"{pairs[node]}" if node in pairs else f"{names[parent]}/{tag}")
    return [digest(name) for name in names]


def outlines(pages: DataFrame) -> DataFrame:
    """Per page its host, its tree, its blocks as (container, hash) and the hash of its longest block."""
    def outline(frames):
        for frame in frames:
            rows = []
            for source in frame["html"]:
                page = Page(source)
                longest = max((text for _, text in page.blocks), key=len, default="")
                rows.append((json.dumps(page.tree), [{"node": n, "text": digest(t)} for n, t in page.blocks], digest(longest)))
            yield pd.concat([frame[["page", "host"]].reset_index(drop=True), pd.DataFrame(rows, columns=["tree", "blocks", "body"])], axis=1)

    return pages.filter("host IS NOT NULL").select("page", "host", "html").mapInPandas(
        outline, "page string, host string, tree string, blocks array<struct<node: int, text: long>>, body long")


def template_blocks(pages: DataFrame) -> DataFrame:
    """Numbers of the blocks that belong to the template of a page's host: page, template.

    A text is template if at least LEAST_PAGES pages with different longest blocks have it
    in one slot, and these are most of the pages with that slot.  A page's longest block
    never is, and copies of one article count once.
    """
    found = written(outlines(pages), "page-outlines")
    hosts = (found.select("host", "body").distinct().groupBy("host").count().filter(F.col("count") >= LEAST_PAGES)
             .join(found.groupBy("host").agg(F.min(F.struct(F.xxhash64("page"), "tree"))["tree"].alias("reference")), "host")
             .select("host", "reference"))

    def align(frames):
        for frame in frames:
            known = {}
            rows = []
            for page, host, tree, blocks, body, reference in frame.itertuples(index=False):
                if (tree, reference) not in known:
                    known[tree, reference] = slots(json.loads(tree), json.loads(reference))
                place = known[tree, reference]
                rows += [(page, k, host, place[b["node"]], b["text"], body) for k, b in enumerate(blocks)]
            yield pd.DataFrame(rows, columns=["page", "block", "host", "slot", "text", "body"])

    placed = written(found.join(written(hosts, "host-references"), "host").select("page", "host", "tree", "blocks", "body", "reference")
                     .mapInPandas(align, "page string, block int, host string, slot long, text long, body long"), "placed-blocks")
    uses = placed.select("host", "slot", "text", "body").distinct().groupBy("host", "slot", "text").agg(F.count("*").alias("uses"))
    sizes = placed.select("host", "slot", "body").distinct().groupBy("host", "slot").agg(F.count("*").alias("pages"))
    constant = uses.filter(F.col("uses") >= LEAST_PAGES).join(sizes, ["host", "slot"]).filter(F.col("uses") >= CONSTANT * F.col("pages"))
    return (placed.join(written(constant.select("host", "slot", "text"), "template-texts"), ["host", "slot", "text"])
            .groupBy("page").agg(F.collect_set("block").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with a column ``text``: the main text of each page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are
    left out, and so is the template of the page's host.  Blocks are joined by line breaks,
    white space within them is one space.  A null or empty page has an empty text.  A page
    without a readable host is read by itself.  Repeated rows have equal texts.  A column
    of ``pages`` named text is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]
    host = F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))
    source = F.coalesce("html", F.lit(""))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), host.alias("host"), source.alias("html"),
                        F.concat_ws("-", F.hex(F.xxhash64("url", "html")), F.hex(F.xxhash64("html", F.lit(1)))).alias("page"))
    template = written(template_blocks(rows), "template-blocks")

    @F.pandas_udf("string")
    def main_text(source: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(text for k, (_, text) in enumerate(Page(s).blocks) if t is None or k not in set(t))
                          for s, t in zip(source, template)], dtype=object)

    return rows.join(template, "page", "left").select("row.*", main_text("html", "template").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = load_tables(spark, tables_dir, ["pages"])["pages"].select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
