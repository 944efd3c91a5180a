"""Similarity join of documents on word shingles: a grouped prefix join.

Two documents link when their shingle sets have a Jaccard similarity of at least ``min_percent``.
Shingles are ordered by how many documents hold them, rarest first. Linked documents then share
a shingle within a short prefix of both sets, and most prefixes hold only shingles that no other
document has.

1. Document frequencies. Tasks cut their documents into chunks and send each distinct shingle
   hash once per chunk to its hash bucket; the buckets answer for shingles held twice or more.
   A shingle that a third of all documents hold thus arrives once per chunk.
2. A document whose shared shingles are too few to reach the threshold is done: it links with
   nothing. Documents with equal sets become one.
3. The remaining documents form families that share prefix shingles. Families are joined inside
   tasks: documents with equal prefix and size are one group, pairs of groups are filtered by
   size, and members are verified on their whole sets. A family too large for a task is cut
   into blocks, one task for each pair of blocks.

Only links that join components are returned, so a group of copies never becomes all its pairs.
``docs`` must be read in the same order if a task is repeated, as tables are; cut the lineage of
anything else with ``checkpoint()`` first. Null texts and texts without words have no shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.components import connected_components
from riverbend.session import job_dir, read_table

# Documents and shingles per chunk (packing one takes about 40 bytes a shingle), texts taken out of
# a batch at once, shingles per frequency bucket, and shingles per join task.
CHUNK_DOCS, CHUNK_SHINGLES = 8192, 500_000
TEXTS_AT_ONCE = 64
BUCKET_SHINGLES = 1_500_000
TASK_SHINGLES = 4_000_000

_BINARY = ["single", "single_doc", "multi", "multi_n", "docs"]
_PACKED = "bucket long, chunk long, " + ", ".join(f"{c} binary" for c in _BINARY)
_SETS = "doc_id long, n long, digest binary, tokens binary"


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; one for all words if there are fewer."""
    found = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    total = np.full(len(h) - size + 1, len(h) if len(h) < words else words, np.uint64)
    for i in range(size):
        total = (total ^ h[i : len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _pack(docs: list[tuple], chunk: int, bits: int) -> pa.RecordBatch:
    """Rows of one chunk: its shingles by bucket, and its documents with the shingles they share."""
    sizes = [len(s) for *_, s in docs]
    hashes = np.concatenate([np.zeros(0, np.uint64), *[s for *_, s in docs]])
    hashes &= np.uint64((1 << (32 + bits)) - 1)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], np.repeat(np.arange(len(docs), dtype=np.uint16), sizes)[order]
    del order
    # The upper bits name the bucket, so sorted hashes lie bucket by bucket.
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(hashes)))
    lone, many, many_n = first[count == 1], first[count > 1], count[count > 1].astype(np.uint32)
    edges = np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32)
    a, b = np.searchsorted(hashes[lone], edges), np.searchsorted(hashes[many], edges)
    rows = []
    for bucket in np.flatnonzero((np.diff(a) > 0) | (np.diff(b) > 0)).tolist():
        one, two = lone[a[bucket] : a[bucket + 1]], many[b[bucket] : b[bucket + 1]]
        times = many_n[b[bucket] : b[bucket + 1]]
        rows.append((bucket, chunk, hashes[one].astype(np.uint32).tobytes(), owner[one].tobytes(), hashes[two].astype(np.uint32).tobytes(), times.tobytes(), None))
    kept = np.repeat(count > 1, count)
    head = np.array([(i, len(s)) for i, _, s in docs], np.int64)
    digests = b"".join(d for _, d, _ in docs)
    # The chunk's own part stays alone in a bucket below zero and passes through unchanged.
    rows.append((-1 - chunk, chunk, hashes[kept].tobytes(), owner[kept].tobytes(), digests, None, head.tobytes()))
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * len(_BINARY)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "chunk", *_BINARY])


def _frequencies(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """For one bucket: the shingles held by two documents or more, as tokens, for every chunk."""
    if key[0] < 0:
        return group
    single = [np.frombuffer(x, np.uint32) for x in group["single"]]
    multi = [np.frombuffer(x, np.uint32) for x in group["multi"]]
    values = np.concatenate([*single, *multi])
    weights = np.concatenate([np.ones(sum(map(len, single))), *[np.frombuffer(x, np.uint32) for x in group["multi_n"]]])
    distinct, place = np.unique(values, return_inverse=True)
    n = np.bincount(place, weights, len(distinct))
    # Tokens sort by frequency (in quarter powers of two), then by hash.
    rank = np.ceil(np.log2(np.maximum(n, 1)) * 4).astype(np.uint64)
    token = rank << np.uint64(56) | np.uint64(key[0] << 32) | distinct.astype(np.uint64)
    token, shared = token[place], n[place] > 1
    rows, at, multi_at = [], 0, sum(map(len, single))
    for chunk, s, d, m in zip(group["chunk"], single, group["single_doc"], multi):
        keep = shared[at : at + len(s)]
        if keep.any() or len(m):
            mine, theirs = token[at : at + len(s)][keep], token[multi_at : multi_at + len(m)]
            rows.append((key[0], chunk, mine.tobytes(), np.frombuffer(d, np.uint16)[keep].tobytes(), theirs.tobytes(), None, None))
        at, multi_at = at + len(s), multi_at + len(m)
    return pd.DataFrame(rows, columns=group.columns)


def _document_sets(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Size, digest and shared tokens of every document of one chunk; no tokens if it cannot link."""
    own = group[group["docs"].notna()].iloc[0]
    parts = group[group["docs"].isna()]
    join = lambda column, kind: np.concatenate([np.zeros(0, kind), *[np.frombuffer(x, kind) for x in parts[column]]])
    low = np.uint64((1 << 56) - 1)
    known = join("multi", np.uint64)
    known = known[np.argsort(known & low)]
    kept, kept_doc = np.frombuffer(own["single"], np.uint64), np.frombuffer(own["single_doc"], np.uint16)
    tokens = np.concatenate([join("single", np.uint64), known[np.searchsorted(known & low, kept)] if len(kept) else kept])
    owner = np.concatenate([join("single_doc", np.uint16), kept_doc])
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    head = np.frombuffer(own["docs"], np.int64).reshape(-1, 2)
    ends = np.searchsorted(owner, np.arange(len(head) + 1))
    rows = []
    for i, (doc, n) in enumerate(head):
        mine = tokens[ends[i] : ends[i + 1]]
        linkable = n and 100 * len(mine) >= percent * n
        rows.append((doc, n, own["multi"][16 * i : 16 * i + 16] if n else None, mine.tobytes() if linkable else None))
    return pd.DataFrame(rows, columns=["doc_id", "n", "digest", "tokens"])


def prefix_tokens(tokens: np.ndarray, n: int, percent: int) -> np.ndarray:
    """The shared tokens among the rarest ``n - ceil(t * n) + 1`` shingles of a set of ``n``."""
    unique = n - len(tokens)
    return tokens[: max(0, n - -(-percent * n // 100) + 1 - unique)]


def join_sets(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets given, by grouped prefix join."""
    order = np.lexsort((ids, sizes))
    groups: dict[tuple, list[int]] = {}
    for i in order:
        groups.setdefault((int(sizes[i]), prefix_tokens(sets[i], int(sizes[i]), percent).tobytes()), []).append(int(i))
    # All places of every token, for counting the overlaps of one set with many at once.
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    by_token = np.argsort(flat, kind="stable")
    flat, owner = flat[by_token], owner[by_token]
    root, links = np.arange(len(sets)), []
    members: list[np.ndarray] = []
    seen: dict[int, list[int]] = {}
    group_size = []
    for g, ((n, prefix), rows) in enumerate(groups.items()):
        members.append(np.array(rows))
        group_size.append(n)
        found = {c for token in np.frombuffer(prefix, np.uint64).tolist() for c in seen.get(token, ())}
        for token in np.frombuffer(prefix, np.uint64).tolist():
            seen.setdefault(token, []).append(g)
        found = [c for c in found if 100 * group_size[c] >= percent * n]
        others = np.concatenate([members[c] for c in found]) if found else np.zeros(0, np.int64)
        for k, i in enumerate(rows):
            rivals = np.concatenate([others, members[g][:k]])
            rivals = rivals[root[rivals] != root[i]]
            if not len(rivals):
                continue
            if len(rivals) <= 8:
                common = np.array([np.isin(sets[i], sets[j], assume_unique=True).sum() for j in rivals])
            else:
                a, b = np.searchsorted(flat, sets[i], "left"), np.searchsorted(flat, sets[i], "right")
                common = np.zeros(len(sets), np.int64)
                for x, y in zip(a.tolist(), b.tolist()):
                    common[owner[x:y]] += 1  # a set holds a token once
                common = common[rivals]
            near = rivals[100 * common >= percent * (n + sizes[rivals] - common)]
            for j in near:
                if root[i] != root[j]:
                    links.append((int(ids[i]), int(ids[j])))
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    return links


def similar_documents(docs: DataFrame, words: int = 5, min_percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links. Letters A-Z match their
    lower case. Rows without an id are left out, as nothing could refer to them. Where rows with
    different texts share an id, the links of each text count for that id.
    """
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "shingle-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # About one shingle per six characters.
    bits = max(0, math.ceil(math.log2(max(1, letters / 6 / BUCKET_SHINGLES))))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        # Few texts at a time become Python strings, so that a batch is not held twice.
        pieces = (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for piece in pieces:
            for doc, text in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist()):
                found = shingle_hashes(text, words)
                held.append((doc, xxhash.xxh3_128_digest(found.tobytes()), found))
                size += len(found)
                if len(held) >= CHUNK_DOCS or size >= CHUNK_SHINGLES:
                    yield _pack(held, part << 32 | number, bits)
                    number, held, size = number + 1, [], 0
        if held:
            yield _pack(held, part << 32 | number, bits)

    packed = docs.mapInArrow(chunks, _PACKED)
    answered = packed.groupBy("bucket").applyInPandas(_frequencies, _PACKED)
    sets = answered.groupBy("chunk").applyInPandas(lambda group: _document_sets(group, min_percent), _SETS)
    sets.write.parquet(f"{path}/sets")
    sets = spark.read.schema(_SETS).parquet(f"{path}/sets")

    classes = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.schema(classes.schema).parquet(f"{path}/classes")
    linkable = sets.where("tokens IS NOT NULL").join(classes.select("digest", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["doc_id", "digest"])
    linkable = linkable.select("doc_id", "n", "tokens")
    linkable.write.parquet(f"{path}/linkable")
    linkable = spark.read.schema("doc_id long, n long, tokens binary").parquet(f"{path}/linkable")
    links = _family_links(linkable, min_percent, path)
    components = connected_components(links)
    joined = classes.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    # Only documents with a copy or a link need their component looked up.
    known = joined.where("copies > 1 OR component_id IS NOT NULL").select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    return sets.join(known, "digest", "left").select(
        sets["doc_id"], F.col("n").alias("n_shingles"), F.coalesce("component_id", sets["doc_id"]).alias("component_id")
    )


def _family_links(sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Links ``a, b`` between the given sets (``doc_id, n, tokens``) that connect all similar ones."""
    spark = sets.sparkSession

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [prefix_tokens(np.frombuffer(t, np.uint64), n, percent).view(np.int64) for n, t in zip(batch["n"], batch["tokens"])]
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]), "token": np.concatenate([np.zeros(0, np.int64), *found])})

    tokens = sets.mapInPandas(prefixes, "doc_id long, token long")
    first = tokens.groupBy("token").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = tokens.join(first, "token").select(F.col("doc_id").alias("a"), "b").distinct()
    shared.write.parquet(f"{path}/shared")
    families = connected_components(spark.read.schema("a long, b long").parquet(f"{path}/shared"))
    placed = sets.join(families.withColumnRenamed("id", "doc_id"), "doc_id").withColumn("size", F.octet_length("tokens") / 8)
    sizes = placed.groupBy("component_id").agg(F.sum("size").alias("total"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    # Small families share tasks; a large one has its own, one for each pair of its blocks.
    bundles = max(1, math.ceil(4 * total / TASK_SHINGLES), int(min(spark.sparkContext.defaultParallelism, total // 10_000)))
    blocks = F.ceil(F.col("total") / (TASK_SHINGLES / 2)).cast("int")
    blocks = F.when(F.col("total") <= TASK_SHINGLES, 1).otherwise(blocks)
    bundle = F.when(F.col("total") <= TASK_SHINGLES / 4, F.pmod(F.xxhash64("component_id"), F.lit(bundles))).otherwise(-1 - F.col("component_id"))
    work = placed.join(sizes.select("component_id", blocks.alias("blocks"), bundle.alias("bundle")), "component_id")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    work = work.select("doc_id", "n", "tokens", "bundle", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    work = work.select("doc_id", "n", "tokens", "bundle", F.least("own", "other").alias("b1"), F.greatest("own", "other").alias("b2"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found = join_sets(group["doc_id"].to_numpy(), group["n"].to_numpy(), [np.frombuffer(t, np.uint64) for t in group["tokens"]], percent)
        return pd.DataFrame(found, columns=["a", "b"])

    work.groupBy("bundle", "b1", "b2").applyInPandas(join, "a long, b long").write.parquet(f"{path}/links")
    return spark.read.schema("a long, b long").parquet(f"{path}/links")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, nine tenths in common."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=3, min_percent=90)
