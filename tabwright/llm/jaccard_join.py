"""An exact Jaccard similarity self-join on word shingles that returns groups rather than pairs.

1. *Prefilter.* Count all segment signatures (see ``pigeonholes``) and prune every document whose probe budget can be
   covered by unshared segments. This excludes most of a corpus from the later stages.
2. *Allocate.* Deduplicate identical sets. A second count, which includes the one-deletion neighbours, gives the cost
   of every probe, and the cheapest probes are selected for each set.
3. *Probe.* Group indexed sets into cells by a frequent segment, so that near-duplicates usually share a cell. Join
   probes to cells rather than sets to avoid generating every pair within a group of near-duplicates.
4. *Verify.* Compare each cell with the sets whose probes matched it, using words rather than hashes. Large cells are
   split into tiles. A tile emits only each member's link count and one edge that keeps its group connected.

Set sizes and the deduplication of identical sets rely on 64-bit shingle hashes; every other link is verified.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InvalidInput
from tabwright.functions.columns import quoted
from tabwright.functions.hashing import bucket
from tabwright.llm import pigeonholes
from tabwright.llm.components import connected_components
from tabwright.llm.corpus import Corpus, build_corpus, get_shuffle_partitions
from tabwright.llm.overlaps import count_overlaps
from tabwright.llm.parcels import DistributedKeyCounter, group_into_blocks
from tabwright.llm.words import build_shingle_sets
from tabwright.operators.lookup import lookup_join, salted_join
from tabwright.runtime import staged

BLOCK_BYTES = 4 << 20

# Approximate maximum number of shingles on each side of a tile. Cells with more than ``TILE_SETS`` sets are also
# split to balance the load across tasks.
TILE_SHINGLES = 1 << 19
TILE_SETS = 128
TILE_KEY = ["cell", "index_part", "probe_part"]


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of directly linked documents). ASCII letters are lowercased. A text with
    fewer than ``width`` words forms one shingle; a null text or one without words has no shingles and no links. The
    threshold is inclusive. Null and duplicate ids are handled by ``build_corpus``.
    """
    return _compute_groups(
        build_corpus(docs.select("doc_id", "text")), width, threshold, block_bytes
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each similarity group."""
    corpus = build_corpus(docs)
    duplicate_ids = (
        _compute_groups(corpus, width, threshold, BLOCK_BYTES)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return corpus.rows.join(staged(duplicate_ids), "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def _compute_groups(
    corpus: Corpus, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    if width < 1 or not 0.1 <= threshold <= 1:
        raise InvalidInput(
            "Shingles need at least one word, and the threshold must lie between 0.1 and 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    n_blocks = corpus.n_blocks(block_bytes)
    prefiltered = staged(
        _prefilter_candidates(corpus.texts, width, min_similarity, n_blocks)
    )
    candidates = prefiltered.filter(F.col("set_digest").isNotNull())
    distinct_sets = staged(
        candidates.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_copies"),
            F.min_by("text", "doc_id").alias("text"),
        )
    )
    members = staged(
        _probe(
            staged(
                _allocate_signatures(
                    distinct_sets.select("doc_id", "text"),
                    width,
                    min_similarity,
                    n_blocks,
                )
            )
        )
    )
    tile_members = _assign_tiles(members).join(
        distinct_sets.drop("set_digest"), "doc_id"
    )
    # Near-duplicates compress well but are expensive to verify, so prevent AQE from coalescing their partitions.
    tiles = tile_members.repartition(
        get_shuffle_partitions(tile_members.sparkSession), *TILE_KEY
    ).groupBy(*TILE_KEY)
    links = staged(
        tiles.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, width, min_similarity),
            "a long, b long, n_links long",
        )
    )

    components = connected_components(links).toDF("doc_id", "component")
    degrees = links.groupBy(F.col("a").alias("doc_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    set_groups = distinct_sets.join(
        components.join(degrees, "doc_id"), "doc_id", "left"
    ).select(
        "set_digest",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )
    doc_groups = lookup_join(
        candidates.drop("text"), set_groups, ["set_digest"], spread_by=["doc_id"]
    ).drop("set_digest")
    pruned = prefiltered.filter(F.col("set_digest").isNull()).select(
        "doc_id", "n_shingles"
    )
    return doc_groups.unionByName(
        pruned.withColumns({"component_id": F.col("doc_id"), "n_links": F.lit(0)})
    )


def _prefilter_candidates(
    rows: DataFrame, width: int, min_similarity: Fraction, n_blocks: int
) -> DataFrame:
    """Return each document's shingle count, plus its text and set digest if it may have a match."""
    counter = DistributedKeyCounter(n_blocks)

    def extract_signatures(block):
        return pigeonholes.segment(
            build_shingle_sets(block["text"], width), min_similarity
        ).signatures, np.zeros(0, np.uint64)

    def prefilter_block(block, replies):
        sets = build_shingle_sets(block["text"], width)
        segments = pigeonholes.segment(sets, min_similarity)
        digests = [None] * len(block)
        for row in pigeonholes.find_candidate_rows(
            segments, counter.totals(replies, segments.signatures)[0] > 1
        ):
            digests[row] = xxhash.xxh3_128_digest(sets.members(row))
        digests = pa.array(digests, pa.binary())
        texts = pc.if_else(digests.is_valid(), block["text"], None)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sets.sizes,
                "set_digest": digests,
                "text": texts,
            }
        )

    blocks = group_into_blocks(rows, n_blocks)
    counts = counter.take(blocks, extract_signatures, lambda n_sets, _: n_sets > 1)
    return blocks.cogroup(counts).applyInArrow(
        prefilter_block, "doc_id long, n_shingles long, set_digest binary, text string"
    )


def _allocate_signatures(
    rows: DataFrame, width: int, min_similarity: Fraction, n_blocks: int
) -> DataFrame:
    """Select the cell, probe keys and index keys for each text. Texts must contain at least one word."""
    counter = DistributedKeyCounter(n_blocks)

    def extract_keys(block):
        segments = pigeonholes.segment(
            build_shingle_sets(block["text"], width), min_similarity
        )
        return segments.signatures, segments.neighbours

    def allocate(block, replies):
        sets = build_shingle_sets(block["text"], width)
        segments = pigeonholes.segment(sets, min_similarity)
        keys = np.concatenate([segments.signatures, segments.neighbours])
        allocation = pigeonholes.allocate_probes(
            segments, *counter.totals(replies, keys)
        )

        def group_by_row(rows, keys):
            return pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(block) + 1)), keys.view(np.int64)
            )

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sets.sizes,
                "cell": allocation.cells.view(np.int64),
                "probes": group_by_row(allocation.probe_rows, allocation.probes),
                "postings": group_by_row(allocation.posting_rows, allocation.postings),
            }
        )

    blocks = group_into_blocks(rows, n_blocks)
    counts = counter.take(
        blocks,
        extract_keys,
        lambda n_exact, n_neighbours: (n_exact > 0) & (n_exact + n_neighbours > 1),
    )
    schema = (
        "doc_id long, size long, cell long, probes array<long>, postings array<long>"
    )
    return blocks.cogroup(counts).applyInArrow(allocate, schema)


def _probe(allocations: DataFrame) -> DataFrame:
    """Return one row per (cell, set) pair where the set is indexed in the cell, probes it, or both."""
    postings = allocations.select(F.explode("postings").alias("key"), "cell", "size")
    index = postings.groupBy("key", "cell").agg(F.min("size").alias("smallest"))
    probes = allocations.select(F.explode("probes").alias("key"), "doc_id", "size")
    member_columns = ["cell", "doc_id", "size"]
    # Salt the join to handle skew: all near-duplicates of a text probe the same few keys.
    matches = salted_join(probes, index, ["key"], "inner", spread_by=["doc_id"])
    hits = matches.filter("smallest <= size").select(
        *member_columns, F.lit(True).alias("hit")
    )
    roles = hits.unionByName(
        allocations.select(*member_columns, F.lit(False).alias("hit"))
    )
    return roles.groupBy(*member_columns).agg(
        F.max("hit").alias("probes"), (~F.min("hit")).alias("indexed")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each cell's members to a grid of tiles, so that every (probing, indexed) pair occurs in one tile."""
    max_balance_parts = math.isqrt(get_shuffle_partitions(members.sparkSession))

    def count_parts(role: str) -> Column:
        memory_parts = F.ceil(F.sum(F.when(F.col(role), F.col("size"))) / TILE_SHINGLES)
        balance_parts = F.least(
            F.ceil(F.count_if(role) / TILE_SETS), F.lit(max_balance_parts)
        )
        return F.least(F.greatest(memory_parts, balance_parts), F.count_if(role)).cast(
            "int"
        )

    cells = members.groupBy("cell").agg(
        count_parts("indexed").alias("n_index_parts"),
        count_parts("probes").alias("n_probe_parts"),
        F.count("*").alias("n"),
    )
    candidates = lookup_join(
        members,
        cells.filter("n > 1 AND n_probe_parts > 0"),
        ["cell"],
        spread_by=["doc_id"],
    ).filter("n > 1")
    index_part = bucket(["doc_id"], F.col("n_index_parts"))
    probe_part = bucket(["doc_id"], F.col("n_probe_parts"))

    def list_tiles(
        role: str, count_column: str, make_tile: Callable[[Column], Column]
    ) -> Column:
        return F.when(
            F.col(role),
            F.transform(F.sequence(F.lit(0), F.col(count_column) - 1), make_tile),
        ).otherwise(F.array())

    index_tiles = list_tiles(
        "indexed", "n_probe_parts", lambda part: F.array(index_part, part)
    )
    probe_tiles = list_tiles(
        "probes", "n_index_parts", lambda part: F.array(part, probe_part)
    )
    tile = F.col("tile")
    return candidates.withColumn(
        "tile", F.explode(F.array_union(index_tiles, probe_tiles))
    ).select(
        "cell",
        tile[0].alias("index_part"),
        tile[1].alias("probe_part"),
        "doc_id",
        (F.col("indexed") & (tile[0] == index_part)).alias("indexed"),
        (F.col("probes") & (tile[1] == probe_part)).alias("probes"),
    )


def _verify_candidate_pairs(
    tile: pa.Table, width: int, min_similarity: Fraction
) -> pa.Table:
    """Compare each probing set with the indexed sets that precede it by (size, id), so each pair is counted once.

    Returns each linked set ``a``, the smallest id ``b`` in its component within this tile, and its number of linked
    documents.
    """
    tile = tile.sort_by("doc_id")
    sets = build_shingle_sets(tile["text"], width, hashed=False)
    n_copies = tile["n_copies"].to_numpy()
    sizes = sets.sizes
    rank = np.argsort(np.argsort(sets.sizes, kind="stable"))
    indexed, probing = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("indexed", "probes")
    )

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for probes, intersection in count_overlaps(sets, probing, indexed):
        union = sizes[probes, None] + sizes[indexed] - intersection
        is_linked = (
            intersection * min_similarity.denominator
            >= union * min_similarity.numerator
        ) & (rank[indexed] < rank[probes, None])
        n_links[probes] += is_linked @ n_copies[indexed]
        n_links[indexed] += (is_linked * n_copies[probes, None]).sum(axis=0)
        for probe, needs_merge in zip(
            probes, is_linked & (roots[indexed] != roots[probes, None])
        ):
            roots_to_merge = roots[np.append(indexed[needs_merge], probe)]
            roots[roots_to_merge] = roots_to_merge.min()
            roots = roots[roots]
    return pa.table(
        {"a": tile["doc_id"], "b": tile["doc_id"].take(roots), "n_links": n_links}
    ).filter(n_links > 0)
