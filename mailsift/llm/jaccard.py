"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of distinct word n-grams are similar
enough.  A document's n-grams are ordered rarest first; two sets that link
share an n-gram within short prefixes of that order, so only documents that
meet on a prefix n-gram are compared, and only if their sizes, the places of
the n-gram in both orders and, for the rest, the counts of their n-grams by
hash range still allow a link.  Whole sets are compared once for each pair.

Groups of copies are never expanded into all pairs.  Equal sets are one node.
Documents that share a prefix n-gram are first compared with one of them;
afterwards only pairs that lie in different components are, which finds every
component and skips the pairs inside those already joined.

N-grams are compared by 64-bit hashes.  Words are lower-cased (A-Z) and end
at ASCII white space; a text with fewer words than an n-gram is one n-gram; a
null or empty text has none and links with nothing.  Rows with the same id
are one document, linked through any of their texts.  Rows with a null id
take part in no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import components
from mailsift.llm.storage import stored

#: An n-gram counts as frequent when at least one document in so many holds it.
FREQUENT = 25_000
#: Size of the bit map that names the documents to compare; if they are more, it lets others through as well.
BITS = 1 << 26
#: So many documents that share a frequent n-gram meet in one group at first.
GROUP = 1000


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the text's n-grams of ``words`` words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(parts))
    n = len(parts) - width + 1
    mixed = np.full(n, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    names = schema.replace(",", "").split()[::2]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    kinds = schema.replace(",", "").split()[1::2]
    return pa.record_batch([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    return _batch(schema, list(zip(*rows)) if rows else [[] for _ in schema.split(",")])


SETS = "doc_id long, n int, set_a long, set_b long, ranges binary, gram long, docs long"


def _describe(words: int):
    """A row for each document, and one for each n-gram that is frequent within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = [], set()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = shingles(text.as_py(), words)
                digest = xxhash.xxh3_128_digest(own.tobytes())
                counts = np.minimum(np.bincount((own >> np.uint64(55)).astype(np.int64), minlength=512), 255).astype(np.uint8)
                a, b = np.frombuffer(digest, np.int64)
                rows.append((doc_id, len(own), int(a), int(b), counts.tobytes(), None, None))
                if digest not in seen:
                    seen.add(digest)
                    held.append(own)
            yield _rows(SETS, rows)
        if held:
            grams, docs = np.unique(np.concatenate(held), return_counts=True)
            often = docs >= max(2, len(held) // FREQUENT)
            none = [None] * int(often.sum())
            yield _batch(SETS, [none] * 5 + [grams[often].view(np.int64), docs[often]])

    return run


PREFIX = "gram long, part int, doc_id long, n int, place int"


def _prefixes(words: int, percent: int, frequent: np.ndarray, docs: np.ndarray):
    """The n-grams of which any similar enough set must hold one, rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found = [[np.empty(0, np.int64)] for _ in range(5)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = shingles(text.as_py(), words)
                digest = xxhash.xxh3_128_digest(own.tobytes())
                if doc_id is None or not len(own) or digest in seen:
                    continue  # a copy within the task would only repeat the same n-grams
                seen.add(digest)
                length = len(own) - -(-percent * len(own) // 100) + 1
                at = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
                held = np.where(frequent[at] == own, docs[at], 0) if len(frequent) else np.zeros(len(own), np.int64)
                order = np.argsort(held, kind="stable")[:length]
                parts = held[order] // GROUP
                part = np.where(parts > 0, 1 + doc_id % (parts + 1), 0)  # 0: all that hold it meet in one group
                for column, values in zip(found, (own[order].view(np.int64), part, np.full(length, doc_id),
                                                  np.full(length, len(own)), np.arange(length))):
                    column.append(values)
            yield _batch(PREFIX, [np.concatenate(c) for c in found])

    return run


def _sets(words: int, wanted: np.ndarray):
    """The n-grams of documents whose place in the bit map ``wanted`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            place = ids % BITS
            held = np.flatnonzero(batch.column(0).is_valid().to_numpy(False) & (wanted[place >> 3] >> (place & 7) & 1 > 0))
            yield _rows("doc_id long, grams binary", [
                (int(ids[i]), shingles(batch.column(1)[i].as_py(), words).tobytes()) for i in held.tolist()])

    return run


def _near(percent: int):
    """Pairs whose counts by hash range differ by no more than sets that link may: the suffix filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 512).astype(np.int16) for c in (3, 5))
            total = batch.column(2).to_numpy().astype(np.int64) + batch.column(4).to_numpy()
            least = -(-percent * total // (100 + percent))  # n-grams that both must have
            near = np.abs(x - y).sum(1) <= total - 2 * least
            yield pa.record_batch([c.filter(pa.array(near)) for c in batch.columns[:2]], names=["a", "b"])

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, b, x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append((a, b))
            yield _rows("a long, b long", links)

    return run


class _Join:
    """The tables that the comparisons share."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        self.docs, self.words, self.percent = docs, words, percent
        described = stored(docs.mapInArrow(_describe(words), SETS), "n-gram-sets")
        self.documents = described.where("gram is null").drop("gram", "docs")
        total = self.documents.count()
        often = (described.where("gram is not null").groupBy("gram").agg(F.sum("docs").alias("docs"))
                 .where(F.col("docs") >= max(2, total // FREQUENT)).toArrow())
        grams, counts = often["gram"].to_numpy().view(np.uint64), often["docs"].to_numpy()
        order = np.argsort(grams)
        # Equal sets are one node, the smallest document that has them.  The nodes are written
        # first: only then can Spark split a set that very many documents have.
        node = stored(self.documents.where("n > 0 and doc_id is not null").groupBy("set_a", "set_b")
                      .agg(F.min("doc_id").alias("node")), "nodes")
        self.member = stored(self.documents.join(node, ["set_a", "set_b"], "left")
                             .select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")), "members")
        first = docs.mapInArrow(_prefixes(words, percent, grams[order], counts[order]), PREFIX)
        # The smaller of two linked sets holds their first common n-gram in an even shorter prefix.
        early = F.expr(f"place <= n - 2 * {percent} * n / {100 + percent} + 1e-6")
        meeting = (first.withColumn("early", early)
                   .withColumn("_docs", F.expr("count(1) over (partition by gram, part)"))
                   .withColumn("_shortest", F.expr("min(if(early, n, null)) over (partition by gram, part)"))
                   .where("part > 0 or _docs > 1 and _shortest <= n").drop("_docs", "_shortest"))
        nodes = self.member.where("node is not null").select("doc_id", "node", F.col("n").alias("_n"))
        meeting = stored(meeting.join(nodes, "doc_id").where("n = _n").drop("_n", "doc_id").distinct(), "prefix-n-grams")
        common = (meeting.groupBy("gram").agg(F.min("node").alias("_least"), F.max("node").alias("_most"),
                                              F.min(F.when(F.col("early"), F.col("n"))).alias("_shortest"))
                  .where("_least < _most").drop("_least", "_most"))
        self.meeting = stored(meeting.join(common, "gram").where("_shortest <= n").drop("_shortest"), "shared-n-grams")

    def same_ids(self) -> DataFrame:
        """Links between the nodes of rows that have one id."""
        nodes = self.member.where("node is not null").select("doc_id", "node")
        several = nodes.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("_most")).where("a < _most")
        return nodes.join(stored(several, "repeated-ids"), "doc_id").where("a < node").select("a", F.col("node").alias("b")).distinct()

    def allowed(self, pairs: DataFrame) -> DataFrame:
        """Distinct pairs whose sizes and places still allow a link.

        Columns x_* and y_* hold node, n and place of each side.  The
        places are taken as those of the first n-gram that both have; a pair
        that links passes with that one, if not with later ones.
        """
        share = f"{self.percent} * (x_n + y_n) / {100 + self.percent}"  # least common n-grams, before rounding up
        return (pairs.where("x_node <> y_node")
                .where(f"100 * least(x_n, y_n) >= {self.percent} * greatest(x_n, y_n)")
                .where(f"least(x_n - x_place, y_n - y_place) >= {share} - 1e-6")
                .select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct())

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` whose whole sets are similar enough."""
        x, y = (self.documents.select(F.col("doc_id").alias(side), F.struct("n", "ranges").alias(name))
                for side, name in (("b", "x"), ("a", "y")))
        pairs = stored(pairs.join(x, "b").join(y, "a").select("a", "b", "x.n", "x.ranges", "y.n", "y.ranges")
                       .toDF("a", "b", "n", "x", "m", "y").mapInArrow(_near(self.percent), "a long, b long").distinct(), "near")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        maps = ids.groupBy(F.expr(f"pmod(id, {BITS}) div 32768").alias("part")).agg(
            F.bitmap_construct_agg(F.pmod("id", F.lit(32768))).alias("bits")).collect()
        wanted = np.zeros(BITS // 8, np.uint8)
        for r in maps:
            wanted[r["part"] * 4096:][:4096] = np.frombuffer(r["bits"], np.uint8)
        sets = stored(self.docs.mapInArrow(_sets(self.words, wanted), "doc_id long, grams binary"), "n-grams")
        x = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("x"))
        y = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("y"))
        return pairs.join(x, "b").join(y, "a").select("a", "b", "x", "y").mapInArrow(_similar(self.percent), "a long, b long")


def _side(df: DataFrame, side: str, *keys: str) -> DataFrame:
    return df.select(*keys, *(F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "place")))


def _bounds(meeting: DataFrame, side: str) -> DataFrame:
    """For each n-gram and component, the range of its set sizes and the most n-grams from this one on."""
    return meeting.groupBy("gram", F.col("component").alias(side)).agg(
        F.min("n").alias(f"{side}_least"), F.max("n").alias(f"{side}_most"), F.max(F.col("n") - F.col("place")).alias(f"{side}_rest"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group ``docs`` (doc_id, text) by chains of links.

    Two documents link when they share at least ``percent`` per cent of the
    n-grams that either has.  One row per row of ``docs``: doc_id, n_shingles
    and component_id, the smallest doc_id that links lead to.
    """
    join = _Join(docs, words, percent)
    least = F.expr("min(struct(node, n, place)) over (partition by gram, part)")
    led = join.meeting.withColumn("_least", least)
    first = join.allowed(led.select(
        *(F.col(c).alias(f"x_{c}") for c in ("node", "n", "place")),
        *(F.col(f"_least.{c}").alias(f"y_{c}") for c in ("node", "n", "place"))))
    tried = stored(first, "compared")
    links = stored(join.links(tried).union(join.same_ids()), "similar")

    # What is left: pairs that share an n-gram but lie in different components.
    labels = components(links)
    meeting = stored(join.meeting.join(labels, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")).drop("part").distinct(), "labelled-n-grams")
    early = meeting.where("early")
    apart = (_bounds(meeting, "c").join(_bounds(early, "d"), "gram").where("c <> d")
             .where(f"d_least <= c_most and 100 * d_most >= {percent} * c_least")
             .where(f"least(c_rest, d_rest) >= {percent} * (c_least + d_least) / {100 + percent} - 1e-6")
             .select("gram", "c", "d"))
    x = _side(meeting, "x", "gram", F.col("component").alias("c"))
    y = _side(early, "y", "gram", F.col("component").alias("d"))
    rest = join.allowed(apart.join(x, ["gram", "c"]).join(y, ["gram", "d"]).where("y_n <= x_n"))
    rest = rest.join(tried, ["a", "b"], "left_anti")
    links = links.union(join.links(stored(rest, "compared")))

    found = components(links)
    return (join.member.join(found, "node", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "node", "doc_id").alias("component_id")))
