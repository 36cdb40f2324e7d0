"""Near-duplicate detection with SimHash, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index buckets the distinct
fingerprints by (position, byte). Within a bucket, pairs that match in at least 8 - d byte positions become
candidates, and their Hamming distance is then verified.

That lower bound allows two optimizations that keep the cost near linear with no false negatives. The k-th matching
byte of a candidate pair is among the first k + d positions, so only the first d + 1 positions need indexing. An
oversized bucket can also be split by intersecting it with the buckets of each position that could hold the next match.
"""

from functools import partial, reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct
from xxhash import xxh64_intdigest

from spindlecast.llm.components import EDGE_SCHEMA, connected_components, star_edges
from spindlecast.llm.tasks import Columns, select_ids_and_texts, map_batches, map_texts
from spindlecast.operators.ranking import first_per_group
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize

_SEED = 42
_BYTES = 8
_SHINGLE_BATCH_SIZE = 65_536
_BUCKET_KEY = ["positions", "bytes"]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return doc_id, hex fingerprint, component_id and kept for each row of `docs` (doc_id, text).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is the smallest doc_id
    in the connected component, and `kept` flags that document. `max_bucket_size` only controls when an index bucket
    is split and does not affect the result.

    Null, empty and blank texts have fingerprint zero and are linked as usual. Duplicate rows each produce an output
    row. A row with a null id joins the group with the same fingerprint, or gets a null group, and is never `kept`.
    Texts are not truncated, tied bits are 0, extra columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {_BYTES - 1}"
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        )
        return {"doc_id": batch["doc_id"], "bits": fingerprints.view(np.int64)}

    fingerprints = materialize(
        map_texts(
            select_ids_and_texts(docs), fingerprint_batch, "doc_id long, bits long"
        )
    )
    nodes = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("bits")
        .agg(F.min("doc_id").alias("node"))
    )
    buckets = _build_candidate_buckets(nodes, max_distance, max_bucket_size)
    components = connected_components(
        map_batches(
            buckets, partial(_find_links, max_distance=max_distance), EDGE_SCHEMA
        )
    )
    groups = nodes.join(components, "node", "left")
    groups = materialize(
        groups.selectExpr("bits", "coalesce(component_id, node) AS component_id")
    )
    return lookup_join(fingerprints, groups, ["bits"], spread_by="doc_id").selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "component_id",
        "coalesce(doc_id = component_id, false) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `simhash_groups` group, preserving all columns.

    Rows with a null id are dropped. If several rows share a retained id, the first in text order is kept.
    """
    groups = simhash_groups(docs, shingle_words, max_distance).groupBy("doc_id")
    kept_ids = materialize(
        groups.agg(F.max("kept").alias("kept"), count("*").alias("n_rows")).filter(
            "kept"
        )
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        return lookup_join(
            keyed_docs,
            ids.select("doc_id"),
            ["doc_id"],
            "left_semi",
            spread_by="doc.text",
        )

    deduplicated = filter_by_ids(kept_ids.filter("n_rows = 1"))
    if not (duplicate_ids := kept_ids.filter("n_rows > 1")).isEmpty():
        deduplicated = deduplicated.union(
            first_per_group(filter_by_ids(duplicate_ids), ["doc_id"], ["doc.text"])
        )
    return deduplicated.select("doc.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: each bit is set if it is set in more than half of the shingle hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    n_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(
            len(hashes), -1
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Bucket distinct fingerprints so that every pair with enough matching bytes shares a bucket.

    A bucket is split until it is small enough or its members match in the minimum number of bytes. Its size is bounded
    in the latter case too, because its fingerprints are distinct and can differ in only `max_distance` bytes.
    """
    min_matches = _BYTES - max_distance
    postings = nodes.selectExpr("bits", "node", "0L AS positions", "-1 AS position")
    finalized = []
    for n_matches in range(1, min_matches + 1):
        next_position = f"explode(sequence(position + 1, {n_matches - 1 + max_distance})) AS position"
        postings = (
            postings.selectExpr("bits", "node", "positions", next_position)
            .withColumn("positions", expr("positions | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", expr("bits & positions"))
        )
        if n_matches == min_matches:
            break
        hot_keys = materialize(
            postings.groupBy(*_BUCKET_KEY)
            .count()
            .filter(f"count > {max_bucket_size}")
            .drop("count")
        )
        if hot_keys.isEmpty():
            break
        finalized.append(
            lookup_join(postings, hot_keys, _BUCKET_KEY, "left_anti", spread_by="node")
        )
        postings = materialize(
            lookup_join(postings, hot_keys, _BUCKET_KEY, "left_semi", spread_by="node")
        )
    buckets = reduce(DataFrame.unionByName, finalized, postings).groupBy(*_BUCKET_KEY)
    return buckets.agg(collect_list(struct("bits", "node")).alias("members")).filter(
        "size(members) > 1"
    )


def _find_links(lists: pa.RecordBatch, max_distance: int) -> Columns:
    """Find near-duplicate edges by filtering pairs on matching bytes, then verifying their Hamming distance.

    Comparisons are vectorized across buckets by pairing members at increasing offsets.
    """
    members = lists["members"].flatten()
    lengths = lists["members"].value_lengths().to_numpy()
    bits = members.field("bits").to_numpy().view(np.uint64)
    nodes = members.field("node").to_numpy()
    bucket_ends = np.repeat(np.cumsum(lengths), lengths)
    left = np.arange(len(bits))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, lengths.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        byte_matches = bits[left].view(np.uint8) == bits[left + offset].view(np.uint8)
        candidates = left[
            np.bitwise_count(byte_matches.view(np.uint64)) >= _BYTES - max_distance
        ]
        verified = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        edges.append(np.stack([nodes[verified], nodes[verified + offset]]))
    return star_edges(*np.concatenate(edges, axis=1))
