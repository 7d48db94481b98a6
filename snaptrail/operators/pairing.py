"""Exact greedy matching of old and new rows by closest amount, for groups of any size.

The result is equivalent to repeatedly pairing the unmatched old and new rows whose amounts differ
least, breaking ties by lowest old and then lowest new row number. Mutual nearest neighbours are
always part of that result. A group too large for one task is therefore reduced by passes that
find such pairs in parallel, until the remaining rows fit.

Column naming: a ``lot`` is a group key, and a ``pile`` is a bucket of the group's rows with equal
amounts. A *run* is a sequence of buckets from one side with none from the other side between them.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import count
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, expr

from snaptrail.functions.closest_pairs import closest_pairs
from snaptrail.movements import MOVEMENTS
from snaptrail.operators import diff
from snaptrail.operators.skew import SplitWindows, group_row_limit, skew_safe_join
from snaptrail.operators.staging import stage
from snaptrail.outcomes import AMBIGUOUS
from snaptrail.sources import scratch

MAX_SLICE_GROWTH = 4
WINDOWS = SplitWindows()
TWO_SIDED = "min(is_old) < max(is_old) AS two_sided"


def pair_ambiguous_rows(raw: DataFrame) -> DataFrame:
    """Propose matches, within each key, for the movements that the snapshot diff left ambiguous."""
    compared = diff.pair_rows(
        diff.save_comparable(stage(raw, MOVEMENTS), "struct(row_no, amount)")
    )
    ambiguous = (
        compared.where(f"outcome IN {AMBIGUOUS}")
        .selectExpr(
            "snapshot_id",
            *diff.KEY,
            "new_row IS NULL AS is_old",
            "coalesce(old_row, new_row) AS this_row",
        )
        .select("*", "this_row.*")
    )
    return pair_by_amount(ambiguous, [*diff.KEY, "snapshot_id"]).drop(*diff.KEY)


def pair_by_amount(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pair rows by closest amount, returning the group keys, old_row_no, new_row_no and amount_gap.

    Requires ``is_old``, ``row_no`` and ``amount`` columns. Rows with a null amount are ignored.
    """
    limit = group_row_limit(rows.sparkSession)
    remaining = rows.where("amount IS NOT NULL").selectExpr(
        f"struct({', '.join(group_keys)}) AS lot",
        "is_old",
        "row_no",
        "bigint(amount * 100) AS cents",
    )
    pair_dfs = []
    for step in _steps(limit):
        small_groups, large_groups = _split_by_size(scratch.save(remaining), limit)
        pair_dfs.append(
            _pair_in_tasks(small_groups.selectExpr("*", "false AS pinned"), ["lot"])
        )
        if large_groups is None:
            break
        pairs = scratch.save_result(step, large_groups).frame
        pair_dfs.append(pairs)
        matched = pairs.selectExpr(
            "lot", "stack(2, true, old_row_no, false, new_row_no) AS (is_old, row_no)"
        )
        remaining = large_groups.join(matched, ["row_no", "is_old", "lot"], "left_anti")
    return reduce(DataFrame.unionByName, pair_dfs).selectExpr(
        "lot.*",
        "old_row_no",
        "new_row_no",
        "CAST(gap * 0.01 AS decimal(19,2)) AS amount_gap",
    )


def _steps(limit: int) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield matching passes. Slices shift so no pair stays split by a boundary, and grow each round up to a cap."""
    yield _pair_equal_amounts
    for iteration in count():
        size = limit * min(2**iteration, MAX_SLICE_GROWTH)
        yield _pair_adjacent_runs
        yield partial(_pair_within_slices, size=size, shift=iteration % 2 * size // 2)
        yield partial(_pair_along_chains, sign=(-1) ** iteration)


def _split_by_size(
    rows: scratch.Saved, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups that still have both sides."""
    if rows.rows <= limit:
        return rows.frame, None
    sizes = rows.frame.groupBy("lot").agg(expr("count(*) AS size"), expr(TWO_SIDED))
    large_groups = scratch.save(
        sizes.where(f"size > {limit}").drop("size"), unfinished=count_if("two_sided")
    )
    flagged = skew_safe_join(rows.frame, large_groups, ["lot"])
    pending = (
        flagged.where("two_sided").drop("two_sided")
        if large_groups.measured["unfinished"]
        else None
    )
    return flagged.where("two_sided IS NULL"), pending


def _pair_in_tasks(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pair rows within groups whose size the caller has bounded. Only many-to-many groups use the Python UDF."""
    groups = rows.groupBy(*group_keys).agg(
        expr("collect_list(struct(cents, row_no, is_old, pinned)) AS entries"),
        expr("least(count_if(is_old), count_if(NOT is_old)) AS fewer"),
    )
    # If one side has a single row, match it to the nearest row on the other side.
    closest = """array_min(flatten(transform(olds, old -> transform(news, new -> struct(
        abs(old.cents - new.cents) AS gap, old.row_no AS old_row_no, new.row_no AS new_row_no,
        old.pinned OR new.pinned AS pinned)))))"""
    single_row_pairs = (
        groups.where("fewer = 1")
        .selectExpr(
            "lot",
            "inline(array(struct(filter(entries, e -> e.is_old), filter(entries, e -> NOT e.is_old))))",
        )
        .toDF("lot", "olds", "news")
        .selectExpr("lot", f"inline(array({closest}))")
        .where("NOT pinned")
    )
    # With a plain explode, Spark would add a filter that evaluates the Python UDF a second time.
    return (
        groups.where("fewer > 1")
        .select("lot", explode_outer(closest_pairs(col("entries"))).alias("pair"))
        .where("pair IS NOT NULL")
        .selectExpr(
            "lot", "pair[0] AS old_row_no", "pair[1] AS new_row_no", "pair[2] AS gap"
        )
        .unionByName(single_row_pairs.drop("pinned"))
    )


def _pair_equal_amounts(rows: DataFrame) -> DataFrame:
    """Pair the k-th old and k-th new row of each amount, leaving no amount with unmatched rows on both sides."""
    return (
        WINDOWS.position(rows, ["lot", "cents", "is_old"], ["row_no"], "nth")
        .groupBy("lot", "cents", "nth")
        .agg(
            expr("max(IF(is_old, row_no, NULL)) AS old_row_no"),
            expr("max(IF(is_old, NULL, row_no)) AS new_row_no"),
        )
        .where("old_row_no IS NOT NULL AND new_row_no IS NOT NULL")
        .selectExpr("lot", "old_row_no", "new_row_no", "0L AS gap")
    )


def _pair_adjacent_runs(rows: DataFrame) -> DataFrame:
    """Pair rows outwards from each boundary between an old run and a new run, ordered by amount.

    The k-th rows to the left and right of the boundary are paired if each ranks the other above the
    nearest opposite-side row beyond its own run. This handles runs of any length in one pass.
    """
    rows = _scan_by_amount(_scan_by_amount(rows, "up", 1), "down", -1)
    run_aggregates = {
        "first_up": F.min("rank_up"),
        "first_down": F.min("rank_down"),
        "length": F.count("*"),
    }
    run_start = "first_up + opposites_up"
    candidates = WINDOWS.totals(
        rows, ["lot", "is_old", "opposites_up"], run_aggregates
    ).selectExpr(
        "lot",
        "is_old",
        "row_no",
        "cents",
        f"""stack(2,
            {run_start}, rank_up - first_up, passed_down,
            {run_start} + length, rank_down - first_down, passed_up
        ) AS (meeting, depth, rival)""",
    )

    def prefers_sql(side: str, other: str) -> str:
        return f"({side}.rival.gap IS NULL OR struct(gap, {other}.row_no AS row_no) < {side}.rival)"

    candidate = "struct(row_no, cents, rival)"
    return (
        candidates.groupBy("lot", "meeting", "depth")
        .agg(
            expr(f"max(IF(is_old, {candidate}, NULL)) AS old"),
            expr(f"max(IF(is_old, NULL, {candidate})) AS new"),
        )
        .selectExpr("*", "abs(old.cents - new.cents) AS gap")
        .where(
            f"gap IS NOT NULL AND {prefers_sql('old', 'new')} AND {prefers_sql('new', 'old')}"
        )
        .selectExpr(
            "lot", "old.row_no AS old_row_no", "new.row_no AS new_row_no", "gap"
        )
    )


def _scan_by_amount(rows: DataFrame, direction: str, sign: int) -> DataFrame:
    """Scan each group by amount in one direction, adding three running values to every row.

    These are its ``rank`` on its own side, the count of opposite-side rows so far (``opposites``),
    and the gap and lowest row number of the nearest of those rows (``passed``).
    """
    bucket = f"struct({sign} * cents AS reach, -row_no AS first)"
    flagged = rows.selectExpr(
        "*",
        "bigint(is_old) AS olds",
        "bigint(NOT is_old) AS news",
        f"IF(is_old, {bucket}, NULL) AS old_pile",
        f"IF(is_old, NULL, {bucket}) AS new_pile",
    )
    order = [expr(f"{sign} * cents"), "row_no"]
    nearest_opposite = "IF(is_old, new_pile, old_pile)"
    return WINDOWS.running(
        flagged, ["lot"], order, sums=["olds", "news"], maxima=["old_pile", "new_pile"]
    ).selectExpr(
        *rows.columns,
        f"IF(is_old, olds, news) AS rank_{direction}",
        f"IF(is_old, news, olds) AS opposites_{direction}",
        f"struct({sign} * cents - {nearest_opposite}.reach AS gap, -{nearest_opposite}.first AS row_no) AS passed_{direction}",
    )


def _pair_along_chains(rows: DataFrame, sign: int) -> DataFrame:
    """Resolve chains in which each pair depends on the previous one, scanning by amount in one direction.

    A chain starts at mutual nearest neighbours and continues over single rows of alternating sides
    while each link ranks worse than the previous one but better than skipping back over two. Matching
    the first link rules out the second and frees the third, so every other link becomes a pair.
    """
    buckets = rows.groupBy("lot", "cents").agg(
        expr(
            "struct(cents, any(is_old) AS is_old, min(row_no) AS row_no, count(*) = 1 AS single) AS pile"
        )
    )
    # Evaluate the link from c to d. Buckets a and b precede it, and the current row's bucket follows it.
    lagged = WINDOWS.preceding(
        buckets, ["lot"], [expr(f"{sign} * cents")], "pile", 4
    ).selectExpr(
        "*",
        *(
            f"get(preceding, size(preceding) - {4 - n}) AS {name}"
            for n, name in enumerate("abcd")
        ),
    )

    def link_sql(x: str, y: str) -> str:
        """Build the sort key for pairing adjacent buckets. Same-side links are invalid and sort last on equal gaps."""
        old, new = (
            f"IF({x}.is_old, {first}.row_no, {second}.row_no)"
            for first, second in ((x, y), (y, x))
        )
        return f"struct(abs({x}.cents - {y}.cents) AS gap, {x}.is_old = {y}.is_old AS void, {old} AS old, {new} AS new)"

    is_candidate = f"NOT link.void AND link < {link_sql('d', 'pile')}"
    starts_chain = f"{is_candidate} AND (b IS NULL OR link < behind)"
    no_closer_match = "(a IS NULL OR link.gap <= abs(c.cents - a.cents))"
    continues_chain = f"{is_candidate} AND behind < link AND b.single AND c.single AND {no_closer_match}"
    links = lagged.selectExpr(
        "*", f"{link_sql('c', 'd')} AS link", f"{link_sql('b', 'c')} AS behind"
    ).selectExpr(
        "lot",
        "position",
        "link",
        f"IF({continues_chain}, NULL, struct(position, ({starts_chain}) IS TRUE AS starts)) AS chain",
    )
    return (
        WINDOWS.running(links, ["lot"], ["position"], maxima=["chain"])
        .where("chain.starts AND (position - chain.position) % 2 = 0")
        .selectExpr(
            "lot", "link.old AS old_row_no", "link.new AS new_row_no", "link.gap"
        )
    )


def _pair_within_slices(rows: DataFrame, size: int, shift: int) -> DataFrame:
    """Split each group into slices by amount, and return the pairs that no other slice can affect.

    This resolves short chains of ties, including between large buckets. Only the first rows of a
    large bucket are used, plus one pinned row representing the rest. The cap lets all buckets fit
    in one slice, but has a lower bound so that each pass makes enough progress. Pinned rows on both
    sides act as sentinels for the neighbouring slices.
    """
    slice_params = (
        rows.groupBy("lot")
        .agg(expr("count(DISTINCT cents) AS piles"))
        .selectExpr(
            "*", f"greatest({size} DIV piles - 1, {isqrt(size) // 2}, 1) AS usable"
        )
        .selectExpr(
            "lot", "usable", f"IF(piles * (usable + 1) <= {size}, 0, {shift}) AS shift"
        )
    )
    ranked = skew_safe_join(
        WINDOWS.position(rows, ["lot", "cents"], ["row_no"], "nth"),
        slice_params,
        ["lot"],
    )
    indexed = WINDOWS.position(
        ranked.where("nth <= usable + 1"), ["lot"], ["cents", "row_no"], "place"
    )

    def slice_id_sql(position: str) -> str:
        return f"({position} - 1 + shift) DIV {size}"

    slice_rows = indexed.selectExpr(
        "lot",
        f"{slice_id_sql('place')} AS part",
        "cents",
        "row_no",
        "nth > usable AS pinned",
        "is_old",
    )
    sentinels = (
        indexed.selectExpr(
            "*",
            f"explode(array({slice_id_sql('place - 1')}, {slice_id_sql('place + 1')})) AS part",
        )
        .where(f"part != {slice_id_sql('place')}")
        .selectExpr(
            "lot",
            "part",
            "cents",
            "-1L AS row_no",
            "true AS pinned",
            "explode(array(true, false)) AS is_old",
        )
    )
    return _pair_in_tasks(slice_rows.unionByName(sentinels), ["lot", "part"])
