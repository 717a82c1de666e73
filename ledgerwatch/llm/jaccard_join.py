"""Documents linked by the Jaccard similarity of their word shingles, with a token-group matrix.

Similar documents are first put into groups: each is compared with a few hubs, and verified links make the groups.
The matrix holds which shingles occur in which group (the union over its members). How many of a document's
leading shingles a group holds bounds the document's overlap with every member, so only groups that reach the bound
are opened. No two members of one group are compared again, so thousands of near copies need pairs in proportion to
their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.bitmap import in_bitmap, key_bitmap
from ledgerwatch.llm.components import components
from ledgerwatch.llm.scratch import Scratch
from ledgerwatch.llm.words import mix, sequence_hashes, shingle_set, word_hashes

SHARED = 3  # leading shingles that two linked documents must have in common, at high similarities
FREQUENT = 64  # occurrences from which a shingle goes behind all others in a document's order
SKETCH_BITS = 1024


def shared_leading_count(percent: int) -> int:
    """Leading shingles to ask for: different sets this similar overlap in percent / (100 - percent) at least."""
    return SHARED if percent >= 100 else min(SHARED, -(-percent // (100 - percent)))


def frequent_counts(length: int):
    """Tasks that count the shingles of their batches; those seen under three times in a batch are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sequence_hashes(w, length) for w in word_hashes(batch.column(0), fold_case=True)]
            tokens, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64),) * 2
            keep = n >= 3
            yield pa.record_batch({"token": tokens[keep].view(np.int64), "n": n[keep].astype(np.int64)})
    return count


def set_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles per bit. Two sets differ in at least as many shingles as their sketches in bits."""
    return np.packbits(np.bincount((mix(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64),
                                   minlength=SKETCH_BITS) & 1).tobytes()


def leading_shingles(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles in the corpus-wide order (frequent ones last, then by hash).

    Two different sets that overlap in ``percent`` of the larger one have at least
    ``shared_leading_count(percent)`` of these in common.
    """
    shared = shared_leading_count(percent)
    if len(shingles) < shared:
        return shingles[:0]  # so few shingles can only match an equal set
    often = in_bitmap(frequent, shingles)
    ordered = np.concatenate([shingles[~often], shingles[often]])
    return ordered[: len(shingles) - (percent * len(shingles) + 99) // 100 + shared]


def describe_sets(length: int, percent: int, frequent: np.ndarray):
    """Tasks that turn (doc_id, text) into the size, identity, sketch and leading shingles of the text's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, identity, sketches, leading = [], [], [], []
            for words in word_hashes(batch.column(1), fold_case=True):
                s = shingle_set(words, length)
                size.append(len(s))
                identity.append(int((mix(s + np.uint64(len(s)))).sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
                sketches.append(set_sketch(s))
                leading.append(leading_shingles(s, frequent, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, leading)])
            values = np.concatenate(leading) if leading else np.zeros(0, np.int64)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(size, pa.int64()), "set_id": pa.array(identity, pa.int64()),
                "sketch": pa.array(sketches, pa.binary()),
                "leading": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))})
    return describe


def whole_sets(length: int, wanted: np.ndarray):
    """Tasks that return the shingles of the wanted documents (and of few others, by chance)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            batch = batch.filter(pa.array(in_bitmap(wanted, mix(ids.view(np.uint64)))))
            found = [shingle_set(w, length).tobytes() for w in word_hashes(batch.column(1), fold_case=True)]
            yield pa.record_batch({"rep": batch.column(0), "shingles": pa.array(found, pa.binary())})
    return sets


def sketches_allow(percent: int):
    """Tasks that drop pairs whose sketches differ in more bits than similar sets may differ in shingles."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8)
                        for c in ("sketch_a", "sketch_b"))
                n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
                differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                batch = batch.filter(pa.array((100 + percent) * differ <= (100 - percent) * n))
            yield batch.select(["a", "b"])
    return prune


def similar_sets(percent: int):
    """Tasks that keep the pairs whose whole sets reach the similarity."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return verify


class SetJoin:
    """The stored tables of one join, and its steps."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, length: int, percent: int):
        self.scratch = Scratch(docs.sparkSession)
        self.docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        self.length, self.percent, self.shared = length, percent, shared_leading_count(percent)
        counts = self.docs.select("text").mapInArrow(frequent_counts(length), "token long, n long")
        often = counts.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
        self.sets = self.scratch.store(self.docs.mapInArrow(
            describe_sets(length, percent, key_bitmap(often, "token")),
            "doc_id long, n long, set_id long, sketch binary, leading array<long>"))
        # documents with equal sets are one: the one with the smallest id stands for them
        self.classes = self.scratch.store(self.sets.where("n > 0").groupBy("set_id", "n").agg(
            F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")))

    def shared_leading(self) -> DataFrame:
        """(token, rep, n, own) for the leading shingles that several documents have; own counts the document's others."""
        tokens = self.sets.select("doc_id", F.explode("leading").alias("token"))
        several = tokens.groupBy("token").count().where("count > 1").select("token")
        reps = self.classes.select(F.col("rep").alias("doc_id"), "n")
        own = F.col("n") - self.needed("n") + self.shared - F.count("*").over(Window.partitionBy("doc_id"))
        return self.scratch.store(tokens.join(self.scratch.store(several), "token").join(reps, "doc_id")
                                  .select("token", F.col("doc_id").alias("rep"), "n", own.alias("own")))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Those of the distinct pairs (a, b) whose sets are similar enough."""
        def side(name: str) -> DataFrame:
            return self.classes.select(F.col("rep").alias(name), F.col("n").alias(f"n_{name}"),
                                       F.col("sketch").alias(f"sketch_{name}"))
        sized = pairs.join(side("a"), "a").join(side("b"), "b")
        close = self.scratch.store(sized.mapInArrow(sketches_allow(self.percent), "a long, b long"))
        # only documents of the remaining pairs give their whole sets
        wanted = key_bitmap(close.select(F.explode(F.array("a", "b"))).mapInArrow(mixed_ids, "key long"), "key")
        whole = self.scratch.store(self.docs.mapInArrow(whole_sets(self.length, wanted), "rep long, shingles binary"))
        both = close.join(whole.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a").join(
            whole.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b")
        links = self.scratch.store(both.mapInArrow(similar_sets(self.percent), "a long, b long"))
        self.scratch.drop(whole)
        return links

    def links(self) -> DataFrame:
        """Links (a, b) that connect the same documents as all links do."""
        leading = self.shared_leading()
        near = self.verified(self.hub_pairs(leading))
        groups = components(near, self.scratch).withColumnRenamed("node", "rep")
        leading = self.scratch.store(leading.join(groups, "rep", "left").select(
            "token", "rep", "n", F.coalesce("component", "rep").alias("group")))
        return near.union(self.verified(self.open_groups(leading, self.qualifying(leading))))

    def similar_size(self, n: str, other: str) -> Column:
        return (100 * F.col(n) >= self.percent * F.col(other)) & (100 * F.col(other) >= self.percent * F.col(n))

    def hub_pairs(self, leading: DataFrame) -> DataFrame:
        """Pairs of each document with two hubs per leading shingle, in proportion to the shingles.

        One hub is the document with the fewest shingles of its own: a text that the others of a cluster were
        copied from. The other is drawn for each shingle, so that copies of copies meet, too.
        """
        rep = [F.xxhash64("token", "rep"), F.col("rep").alias("hub"), F.col("n").alias("n_hub")]
        hubs = self.scratch.store(leading.groupBy("token").agg(
            F.min(F.struct("own", *rep)).alias("central"), F.min(F.struct(*rep)).alias("drawn")).select("token", F.explode(
                F.array(*[F.struct(f"{h}.hub", f"{h}.n_hub") for h in ("central", "drawn")])).alias("h")).select("token", "h.*"))
        return leading.join(hubs, "token").where((F.col("rep") != F.col("hub")) & self.similar_size("n", "n_hub")).select(
            F.greatest("rep", "hub").alias("a"), F.least("rep", "hub").alias("b")).distinct()

    def needed(self, n: str | Column) -> Column:
        """Shingles that a set of ``n`` has in common with any similar set, at least."""
        return F.ceil(self.percent * (F.col(n) if isinstance(n, str) else n) / 100)

    def may_match(self, n: str, other: str | Column, common: str) -> Column:
        """Whether sets of these sizes can be similar if they have ``common`` leading shingles in common.

        Take the set whose leading shingles end first in the order of all shingles. It has ``needed`` less ``shared`` others, and
        only those can be common besides the leading ones, so the overlap is bounded.
        """
        n, other = F.col(n), F.col(other) if isinstance(other, str) else other
        overlap = F.col(common) - self.shared + self.needed(F.greatest(n, other))
        return (100 + self.percent) * overlap >= self.percent * (n + other)

    def qualifying(self, leading: DataFrame) -> DataFrame:
        """(rep, n, other, common): groups of smaller number whose union holds enough of a document's leading shingles
        for a member to match it."""
        matrix = leading.groupBy("token", F.col("group").alias("other")).agg(F.min("n").alias("n_min"), F.max("n").alias("n_max"))
        fits = (100 * F.col("n_max") >= self.percent * F.col("n")) & (100 * F.col("n") >= self.percent * F.col("n_min"))
        bound = leading.join(self.scratch.store(matrix), "token").where((F.col("other") < F.col("group")) & fits)
        found = bound.groupBy("rep", "n", "other").agg(
            F.count("*").alias("common"), F.min("n_min").alias("n_min"), F.max("n_max").alias("n_max")).where(F.col("common") >= self.shared)
        # the further a member's size is from the document's, the fewer leading shingles have to be common, so the ends of the
        # range decide; of the larger sizes that need as much as the largest, the first asks for the least
        smallest = F.greatest(F.col("n_min"), self.needed("n"))
        largest = F.least(F.col("n_max"), F.floor(100 * F.col("n") / self.percent))
        largest = F.greatest(F.col("n"), F.floor(100 * (self.needed(largest) - 1) / self.percent) + 1)
        return self.scratch.store(found.where(
            self.may_match("n", F.least(smallest, "n_max"), "common") | (F.col("n_max") >= F.col("n")) & self.may_match("n", largest, "common")
        ).drop("n_min", "n_max"))

    def open_groups(self, leading: DataFrame, queries: DataFrame) -> DataFrame:
        """Pairs of a document and those members of the groups it qualifies for that can match it by size."""
        members = leading.select(F.col("group").alias("other"), F.col("rep").alias("b"), F.col("n").alias("n_b")).distinct()
        return queries.join(members, "other").where(
            self.similar_size("n", "n_b") & self.may_match("n", "n_b", "common")).select(F.col("rep").alias("a"), "b")


def mixed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids with their bits spread, as keys of a bitmap."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        yield pa.record_batch({"key": mix(ids.view(np.uint64)).view(np.int64)})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group the documents whose word shingles overlap; one row per document.

    Words are runs without white space, A-Z in lower case. A document's set holds its distinct runs
    of ``length`` words, or all its words as one run if there are fewer. Two documents are linked when
    100 * intersection >= ``percent`` * union, and grouped when links connect them.

    Returns (doc_id, n_shingles, component_id): the set's size and the smallest id of the group. A
    null, empty or blank text has no shingles and is alone in its group. Ids must be unique and not
    null; other columns are ignored. Sets are compared by 64-bit hashes.
    """
    join = SetJoin(docs, id_col, text_col, length, percent)
    scratch = join.scratch
    groups = components(join.links(), scratch)
    classes = scratch.store(join.classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", "n", F.coalesce("component", "rep").alias("component_id")))
    return join.sets.join(classes, ["set_id", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: five-word shingles, similarity of 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
