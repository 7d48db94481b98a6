"""Exact Jaccard similarity join on word shingle sets, using T-occurrence search.

1. Deduplicate identical texts, and prune texts that share too few shingles with the rest of the corpus.
2. Sort shingles by ascending frequency. Two similar texts must share a shingle in their prefixes (the
   prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). For
   each prefix shingle, a text is assigned to the *group* keyed by the first text in that shingle's
   posting list, so any two similar texts have a group in common.
3. Each task builds an inverted index for one *cell* (a group, or a size-bounded partition of one) and
   probes it with DivideSkip for each text in the cell.
4. Large groups are first split into overlapping cells, which connects near-duplicates in linear time.
   Only texts left outside the group's largest component are then searched against the whole group.

Shingles are compared by 64-bit hashes.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from snaptrail.llm.blocks import sizes_to_offsets, map_blocks, run_starts
from snaptrail.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    text_digest,
    temp_column_name,
    text_or_empty,
    join_on_digest,
)
from snaptrail.llm.corpus import broadcast_if_small, distinct_texts, save_texts
from snaptrail.llm.divide_skip import divide_skip
from snaptrail.llm.repeats import Occurrences, find_repeated_occurrences
from snaptrail.llm.rolling import rolling_hashes, word_hashes
from snaptrail.operators.components import find_component_roots
from snaptrail.session import bind_to_session
from snaptrail.sources import scratch

CELL_WEIGHT = 200_000
# Fixed weight added to each text's shingle count, so the number of texts per cell is also bounded.
TEXT_WEIGHT = 1000
PASSES = 2
PARITY_WORDS = 16


def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text: str = "text",
    id_column: str = "doc_id",
    cell_weight: int = CELL_WEIGHT,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    A document's shingles are its distinct n-grams of ``width`` words, split on ASCII whitespace with A-Z
    lowercased. A shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent. Null texts and texts without words are never linked.
    Null ids are ignored, so a component gets a null id only if all of its ids are null.
    ``cell_weight`` bounds memory per task and does not affect the result.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This requires
    finding every link, which is quadratic in the size of a near-duplicate group.
    """
    build = (
        _SimilarityJoin.counted_components
        if count_links
        else _SimilarityJoin.components
    )
    components = _SimilarityJoin(
        docs, width, percent, text, id_column, cell_weight
    ).result(build)
    component_id = when(col("n_shingles") == 0, col(id_column)).otherwise(
        col("component_id")
    )
    return join_on_digest(docs, text, components.drop("represents")).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep one row per component of :func:`near_duplicate_components`, preserving the input columns.

    The row with the lowest id (nulls last) is kept, with ties broken by the lowest text digest.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    components = _SimilarityJoin(
        docs, width, percent, text, id_column, CELL_WEIGHT
    ).result(_SimilarityJoin.components)
    key_column = temp_column_name()
    keep_column = temp_column_name()
    representatives = components.where("represents").select(
        struct("digest", col("component_id").alias("id")).alias(key_column),
        col("represents").alias(keep_column),
    )
    return (
        docs.withColumn(
            key_column,
            struct(text_digest(text).alias("digest"), col(id_column).alias("id")),
        )
        .dropDuplicates([key_column])
        .join(representatives, key_column, "left")
        .where(col(keep_column) | ~text_or_empty(text).rlike(WHITESPACE_WORD_PATTERN))
        .drop(key_column, keep_column)
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    text: str = "text",
    id_column: str = "doc_id",
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``first_id``, ``second_id``, ``overlap`` and ``similarity``.

    Each text is identified by the lowest id among its exact duplicates. The pair count is quadratic in the
    size of a near-duplicate group, so prefer :func:`near_duplicate_components` unless you need the pairs.
    """
    return _SimilarityJoin(docs, width, percent, text, id_column, cell_weight).result(
        _SimilarityJoin.pairs
    )


class _SimilarityJoin:
    """The stages of a similarity join and their shared parameters."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        percent: int,
        text: str,
        id_column: str,
        cell_weight: int,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must lie in 1 to 100"
            )
        self.spark = docs.sparkSession
        self.width = width
        self.percent = percent
        self.cell_weight = cell_weight
        sizes = map_blocks(
            col("bytes"),
            lambda texts: _shingle_sets(texts, width).value_lengths(),
            "int",
        )
        self.texts = distinct_texts(docs, text, lowest_id=F.min(id_column)).withColumn(
            "n_shingles", sizes.cast("long")
        )

    def result(self, build) -> DataFrame:
        return bind_to_session(
            scratch.save_result(lambda: build(self, save_texts(self.texts))).frame,
            self.spark,
        )

    def components(self, texts: scratch.Saved) -> DataFrame:
        sets, members = self._sets_and_members(texts)
        roots = scratch.save_result(
            find_component_roots,
            self._search(self._within_cells(sets, members)).drop("overlap"),
        )
        if members.measured["divided"]:
            cross_links = scratch.save(
                self._search(
                    self._across_cells(sets, _with_component(members.frame, roots))
                )
            )
            if cross_links.rows:
                roots = scratch.save_result(
                    find_component_roots,
                    roots.frame.union(cross_links.frame.drop("overlap")),
                )
        return _label_components(texts, roots)

    def counted_components(self, texts: scratch.Saved) -> DataFrame:
        links = scratch.save(self._every_link(texts).drop("overlap")).frame
        neighbors = links.selectExpr("stack(2, a, b, b, a) AS (own, text_id)").join(
            texts.frame, "text_id"
        )
        neighbor_counts = neighbors.groupBy(col("own").alias("text_id")).agg(
            F.sum("copies").alias("partners")
        )
        link_counts = texts.frame.join(neighbor_counts, "text_id", "left").selectExpr(
            "digest",
            "IF(n_shingles > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links",
        )
        return _label_components(
            texts, scratch.save_result(find_component_roots, links)
        ).join(link_counts, "digest")

    def pairs(self, texts: scratch.Saved) -> DataFrame:
        links = self._every_link(texts)
        for side in ("a", "b"):
            metadata = texts.frame.selectExpr(
                f"text_id AS {side}", f"struct(lowest_id, n_shingles) AS text_{side}"
            )
            links = links.join(metadata, side)
        return links.selectExpr(
            "sort_array(array(text_a.lowest_id, text_b.lowest_id))[0] AS first_id",
            "greatest(text_a.lowest_id, text_b.lowest_id) AS second_id",
            "overlap",
            "overlap / (text_a.n_shingles + text_b.n_shingles - overlap) AS similarity",
        )

    def _every_link(self, texts: scratch.Saved) -> DataFrame:
        sets, members = self._sets_and_members(texts)
        single_cell = self._within_cells(
            sets, members.narrowed(members.frame.where("cells = 1"))
        )
        multi_cell = self._across_cells(
            sets, members.frame.withColumn("component", col("text_id"))
        )
        return (
            self._search(single_cell, every_link=True)
            .union(self._search(multi_cell, every_link=True))
            .distinct()
        )

    def _sets_and_members(
        self, texts: scratch.Saved
    ) -> tuple[DataFrame, scratch.Saved]:
        sets = scratch.save_result(self._ordered_sets, texts).frame
        members = scratch.save_result(
            self._members, sets, divided=count_if(col("cells") > 1)
        )
        return sets.select("text_id", "n_shingles", "shingles", "rarity"), members

    def _candidates(self, texts: scratch.Saved) -> DataFrame:
        """Return the ``shingles`` of texts that overlap the rest of the corpus enough to meet the threshold."""
        shared_counts = find_repeated_occurrences(
            texts.narrowed(texts.frame.select("text_id", "bytes")),
            partial(_shingle_occurrences, width=self.width),
            {"text_id": "bigint"},
            lambda occurrences: occurrences.groupBy("text_id").count(),
            PASSES,
        )
        totals = (
            shared_counts.groupBy("text_id")
            .agg(F.sum("count").alias("shared"))
            .join(texts.frame, "text_id")
        )
        candidate_ids = scratch.save(
            totals.where(f"100 * shared >= {self.percent} * n_shingles").select(
                "text_id"
            )
        )
        shingles = map_blocks(
            col("bytes"), partial(_shingle_sets, width=self.width), "array<bigint>"
        )
        candidates = texts.frame.join(
            broadcast_if_small(candidate_ids), "text_id", "left_semi"
        )
        return candidates.select("text_id", "n_shingles", shingles.alias("shingles"))

    def _ordered_sets(self, texts: scratch.Saved) -> DataFrame:
        """Sort each candidate's shared ``shingles`` by ascending frequency and compute its group keys.

        ``heads`` holds the keys for the probe prefix, and ``indexed_in`` those for the index prefix.
        """
        candidates = scratch.save_result(self._candidates, texts).frame
        postings = candidates.selectExpr("text_id", "explode(shingles) AS shingle")
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("length"), F.min("text_id").alias("head")
        )
        entries = (
            postings.join(
                scratch.save(shingle_stats.where("length > 1")).frame, "shingle"
            )
            .repartition("text_id")
            .groupBy("text_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(length, shingle, head))) AS entries"
                ),
                expr("sum(1000 - 1000 DIV length) AS commonness"),
            )
            .join(candidates.drop("shingles"), "text_id")
        )

        def prefix_group_keys(numerator: int, denominator: int) -> Column:
            """Return the group keys of the prefix that any overlap of at least this fraction must intersect."""
            min_overlap = (
                f"({numerator} * n_shingles + {denominator - 1}) DIV {denominator}"
            )
            return expr(
                f"slice(entries.head, 1, greatest(size(entries) - {min_overlap} + 1, 0))"
            )

        return entries.select(
            "text_id",
            "n_shingles",
            col("entries.shingle").alias("shingles"),
            expr("1 - commonness / (1000 * n_shingles) AS rarity"),
            prefix_group_keys(self.percent, 100).alias("heads"),
            # The overlap is a larger fraction of the smaller set, so a shorter index prefix is sufficient.
            prefix_group_keys(2 * self.percent, 100 + self.percent).alias("indexed_in"),
        ).where("size(heads) > 0")

    def _members(self, sets: DataFrame) -> DataFrame:
        """Return each candidate group's members, with its number of ``cells`` and lowest-rarity text (``hub``).

        A group is only responsible for pairs whose rarest common shingle maps to it. Their overlap is
        bounded by each member's ``reach``: the length of its suffix from the first shingle that maps there.
        """
        members = sets.selectExpr(
            "*", "explode(array_distinct(heads)) AS group"
        ).selectExpr(
            "group",
            "text_id",
            "rarity",
            "n_shingles",
            "size(shingles) - array_position(heads, group) + 1 AS reach",
            "array_contains(indexed_in, group) AS indexed",
            f"size(shingles) + {TEXT_WEIGHT} AS weight",
        )
        num_cells = f"least(count(*), ceil(2 * sum(weight) / {self.cell_weight}))"
        groups = members.groupBy("group").agg(
            expr("count(*) > 1 AND any(indexed) AS promising"),
            expr(
                f"IF(sum(weight) <= {self.cell_weight} OR count(*) = 2, 1, {num_cells}) AS cells"
            ),
            expr("min_by(text_id, struct(rarity, text_id)) AS hub"),
            expr("min(IF(indexed, n_shingles, NULL)) AS smallest"),
        )
        candidate_groups = scratch.save(
            groups.where("promising").drop("promising")
        ).frame
        positional_filter = (
            f"{100 + self.percent} * reach >= {self.percent} * (n_shingles + smallest)"
        )
        return (
            members.join(candidate_groups, "group")
            .where(positional_filter)
            .drop("rarity", "n_shingles", "smallest")
        )

    @staticmethod
    def _within_cells(sets: DataFrame, members: scratch.Saved) -> DataFrame:
        """Hash each member into up to two of its group's cells, and replicate the hub to all of them."""
        cell_ids = "array_distinct(array(pmod(xxhash64(text_id, 1), cells), pmod(xxhash64(text_id, 2), cells)))"
        return (
            members.frame.join(sets, "text_id")
            .selectExpr(
                "*",
                f"explode(IF(text_id = hub, sequence(0, cells - 1), {cell_ids})) AS number",
            )
            .withColumns(
                {
                    "cell": struct("group", "number"),
                    "asks": lit(True),
                    "component": col("text_id"),
                }
            )
        )

    def _across_cells(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Build cells covering all candidate pairs of a split group, except those within its largest component.

        Members outside that component probe all indexed members, while members inside it probe only the
        indexed members outside. In both searches, every probe block is paired with every index block.
        """
        split_members = scratch.save(members.where("cells > 1")).frame
        component_sizes = split_members.groupBy("group", "component").count()
        largest = component_sizes.groupBy("group").agg(
            expr("max(struct(count, component)).component AS main")
        )
        roles = "stack(3, inside, true, true, false, false, indexed, true, false, indexed AND NOT inside)"
        sides = scratch.save(
            split_members.join(scratch.save(largest).frame, "group")
            .withColumn("inside", expr("component = main"))
            .selectExpr("*", f"{roles} AS (by_insiders, asks, takes_part)")
            .where("takes_part")
            .selectExpr(
                "struct(group, by_insiders) AS search",
                "asks",
                "text_id",
                "component",
                "weight",
                "reach",
            )
        ).frame

        def count_blocks(side: str) -> Column:
            return expr(
                f"least(count_if({side}), ceil(2 * sum(IF({side}, weight, 0)) / {self.cell_weight}))"
            )

        grids = sides.groupBy("search").agg(
            count_blocks("asks").alias("rows"),
            count_blocks("NOT asks").alias("columns"),
        )
        return (
            sides.join(
                scratch.save(grids.where("rows > 0 AND columns > 0")).frame, "search"
            )
            .join(sets, "text_id")
            .withColumn("own", expr("pmod(xxhash64(text_id), IF(asks, rows, columns))"))
            .selectExpr(
                "*", "explode(sequence(0, IF(asks, columns, rows) - 1)) AS other"
            )
            .withColumn(
                "cell",
                expr(
                    "struct(search, IF(asks, own, other) AS row, IF(asks, other, own) AS column)"
                ),
            )
            .withColumn("indexed", ~col("asks"))
        )

    def _search(self, cells: DataFrame, every_link: bool = False) -> DataFrame:
        percent = self.percent

        def search_cell(cell: pa.Table) -> pa.Table:
            links = np.array(
                _find_links_in_cell(cell, percent, every_link), np.int64
            ).reshape(-1, 3)
            return pa.table(list(links.T), ["a", "b", "overlap"])

        search_columns = ["asks", "indexed", "reach", "component"]
        search_input = cells.select(
            "cell", "text_id", "n_shingles", "shingles", "rarity", *search_columns
        )
        return search_input.groupBy("cell").applyInArrow(
            search_cell, "a bigint, b bigint, overlap bigint"
        )


def _label_components(texts: scratch.Saved, roots: scratch.Saved) -> DataFrame:
    """Return each text's ``component_id``, flagging the component's representative in ``represents``."""
    members = scratch.save(_with_component(texts.frame.drop("bytes"), roots)).frame
    representative = expr(
        "min(struct(lowest_id IS NULL AS nameless, lowest_id, digest)) AS chosen"
    )
    return members.join(
        scratch.save(members.groupBy("component").agg(representative)).frame,
        "component",
    ).selectExpr(
        "digest",
        "n_shingles",
        "chosen.lowest_id AS component_id",
        "chosen.digest = digest AS represents",
    )


def _with_component(df: DataFrame, roots: scratch.Saved) -> DataFrame:
    joined = df.join(roots.frame.toDF("text_id", "component"), "text_id", "left")
    return joined.withColumn("component", coalesce("component", "text_id"))


def _shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct shingle hashes of each text."""
    words, sizes = word_hashes(text.lower() for text in texts.to_pylist())
    hashes, sets = rolling_hashes(words, width), []
    for start, size in zip(sizes_to_offsets(sizes).tolist(), sizes.tolist()):
        if size < width:
            sets.append(rolling_hashes(words[start : start + size], max(size, 1)))
        else:
            sorted_hashes = np.sort(hashes[start : start + size - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
    offsets = pa.array(sizes_to_offsets(map(len, sets)), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))


def _shingle_occurrences(block: pa.RecordBatch, width: int) -> Occurrences:
    sets = _shingle_sets(block["bytes"], width)
    hashes = sets.values.to_numpy().view(np.uint64)
    text_ids = np.repeat(block["text_id"].to_numpy(), sets.value_lengths().to_numpy())
    return Occurrences(
        hashes, hashes, np.zeros(len(hashes), bool), {"text_id": text_ids}
    )


def _find_links_in_cell(
    cell: pa.Table, percent: int, every_link: bool
) -> list[tuple[int, int, int]]:
    """Match a cell's probe texts against its indexed texts, skipping connected pairs unless ``every_link`` is set."""
    # Process low-rarity texts first: they connect most of the others early, which prunes later searches.
    cell = cell.sort_by([("rarity", "ascending"), ("text_id", "ascending")])
    ids, sizes, is_probe, is_indexed = (
        cell[name].to_numpy() for name in ("text_id", "n_shingles", "asks", "indexed")
    )
    suffix_lengths = cell["reach"].to_numpy()
    components = cell["component"].to_numpy().copy()
    sets = cell["shingles"].to_numpy()
    lengths = np.array(list(map(len, sets)))
    bitmaps = _compute_parity_bitmaps(cell["shingles"])
    inverted_index = None

    links, probed = [], np.zeros(len(ids), bool)
    for probe in np.flatnonzero(is_probe).tolist():
        min_overlap = -(-percent * (sizes + sizes[probe]) // (100 + percent))
        hamming = np.bitwise_count(bitmaps ^ bitmaps[probe]).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            np.minimum(suffix_lengths, suffix_lengths[probe]),
            (lengths + lengths[probe] - hamming) // 2,
        )
        eligible = (
            is_indexed & ~(probed & is_indexed[probe]) & (min_overlap <= max_overlap)
        )
        candidates = np.flatnonzero(
            eligible & (components != components[probe])
        ).tolist()
        probed[probe] = True
        if not candidates:
            continue
        inverted_index = inverted_index or _build_inverted_index(sets, is_indexed)
        postings = list(filter(None, map(inverted_index.get, sets[probe].tolist())))
        for other, overlap in divide_skip(
            postings,
            int(min_overlap[candidates].min()),
            partial(_next_at_least, candidates),
        ):
            if overlap >= min_overlap[other]:
                links.append((*sorted((ids[probe], ids[other])), overlap))
                if not every_link:
                    components[components == components[other]] = components[probe]
                    candidates[:] = np.flatnonzero(
                        eligible & (components != components[probe])
                    ).tolist()
    return links


def _build_inverted_index(
    sets: Sequence[np.ndarray], is_indexed: np.ndarray
) -> dict[int, list[int]]:
    inverted_index = defaultdict(list)
    for row_index in np.flatnonzero(is_indexed).tolist():
        for shingle in sets[row_index].tolist():
            inverted_index[shingle].append(row_index)
    return inverted_index


def _compute_parity_bitmaps(sets: pa.ChunkedArray) -> np.ndarray:
    """Return one bitmap per set, in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    shingles = pc.list_flatten(sets).to_numpy()
    bitmaps = np.zeros((len(sets), PARITY_WORDS), np.int64)
    word_indices = (
        pc.list_parent_indices(sets).to_numpy() * PARITY_WORDS
        + (shingles >> 32) % PARITY_WORDS
    )
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, 1 << (shingles >> 24 & 63))
    return bitmaps.view(np.uint64)


def _next_at_least(numbers: Sequence[int], lowest: int) -> float:
    index = bisect_left(numbers, lowest)
    return numbers[index] if index < len(numbers) else math.inf
