"""Brute-force, row-by-row reference implementations in plain Python, used to verify the Spark results."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from snaptrail.feed import VALIDITY_TYPES
from snaptrail.movements import DIRECTION_SYNONYMS, FUNDS, MOVEMENTS
from snaptrail.outcomes import OUTCOMES


def clean(row):
    """Return the eight cleaned business values of a raw row."""

    def trim(name):
        return None if row[name] is None else row[name].strip(" ")

    fund = re.sub(r"\s+", " ", row["fund"] or "", flags=re.ASCII).strip(" ").lower()
    amount = row["amount"]
    is_valid_amount = amount is not None and math.isfinite(amount)
    return (
        trim("id_cliente"),
        _parse_date(trim("date") or ""),
        trim("product"),
        DIRECTION_SYNONYMS.get((trim("type") or "").lower()),
        next((name for name in FUNDS if name.lower() == fund), None),
        (
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_valid_amount
            else None
        ),
        trim("description"),
        trim("commercial_name"),
    )


def _parse_date(text):
    year = r"(?P<year>\d{4})"
    month = r"(?P<month>\d\d?)"
    day = r"(?P<day>\d\d?)"
    match = re.fullmatch(
        f"{day}/{month}/{year}" if "/" in text else f"{year}-{month}-{day}",
        text,
        re.ASCII,
    )
    try:
        return match and date(
            **{part: int(digits) for part, digits in match.groupdict().items()}
        )
    except ValueError:
        return None


def diff_snapshots(old, new):
    """Compare two mappings of row id to cleaned values and return (old id, new id, outcome) tuples."""
    old_ids_by_content = defaultdict(list)
    for row_id in sorted(old):
        old_ids_by_content[old[row_id]].append(row_id)
    results = []
    unmatched_by_key = defaultdict(lambda: ([], []))
    for row_id in sorted(new):
        if old_ids_by_content[new[row_id]]:
            results.append(
                (old_ids_by_content[new[row_id]].pop(0), row_id, "UNCHANGED")
            )
        else:
            unmatched_by_key[_get_match_key(new[row_id])][1].append(row_id)
    for content, row_ids in old_ids_by_content.items():
        unmatched_by_key[_get_match_key(content)][0].extend(row_ids)
    for removed, added in unmatched_by_key.values():
        if len(removed) == len(added) == 1:
            results.append((removed[0], added[0], "CORRECTED"))
        else:
            suffix = "_AMBIGUOUS" if removed and added else ""
            results += [(row_id, None, f"DELETED{suffix}") for row_id in removed]
            results += [(None, row_id, f"NEW{suffix}") for row_id in added]
    return results


def _get_match_key(content):
    """Return the trailing transaction id if present, otherwise all values except amount and description."""
    return (
        content[8:] if content[8:] not in ((), (None,)) else content[:5] + content[7:]
    )


def count_outcomes(results):
    counts = Counter(outcome for _, _, outcome in results)
    return tuple(counts[outcome] for outcome in OUTCOMES)


def clean_snapshots(raw_rows):
    """Return cleaned values keyed by snapshot id (in ascending order), then by row number."""
    snapshots = defaultdict(dict)
    for row in raw_rows:
        snapshots[row["snapshot_id"]][row["row_no"]] = clean(row)
    return dict(sorted(snapshots.items()))


def replay(snapshots, initial_history=(), columns=tuple(MOVEMENTS.values)):
    """Apply cleaned snapshots in sequence and return the resulting history rows as tuples."""
    history = [dict(version) for version in initial_history]
    names = ["record_id", "version", *columns, *VALIDITY_TYPES]
    for snapshot_id, rows in snapshots.items():
        latest = {
            version["record_id"]: version
            for version in sorted(history, key=lambda version: version["version"])
        }
        current = {
            key: itemgetter(*columns)(version)
            for key, version in latest.items()
            if version["is_current"]
        }
        max_record_id = max(latest, default=0)
        for record_id, row_no, outcome in sorted(
            diff_snapshots(current, rows), key=lambda result: result[1] or 0
        ):
            if outcome == "UNCHANGED":
                continue
            if record_id is None:
                max_record_id += 1
                record_id, version_no = max_record_id, 1
            else:
                latest[record_id].update(
                    valid_to=snapshot_id, close_reason=outcome, is_current=False
                )
                version_no = latest[record_id]["version"] + 1
            if row_no is not None:
                values = (
                    record_id,
                    version_no,
                    *rows[row_no],
                    snapshot_id,
                    row_no,
                    outcome,
                    None,
                    None,
                    True,
                )
                history.append(dict(zip(names, values)))
    return [tuple(version[name] for name in names) for version in history]


def replay_with_cut_over(tagged_rows):
    """Replay two snapshots ignoring transaction ids, then attach the ids and match later snapshots on them."""
    snapshots = clean_snapshots(tagged_rows)
    if not snapshots:
        return []
    txn_ids = {
        (row["snapshot_id"], row["row_no"]): row["txn_id"] for row in tagged_rows
    }
    *prior_ids, cutover_id = list(snapshots)[:2]
    current = {
        version[0]: version[2:10]
        for version in replay({n: snapshots[n] for n in prior_ids})
    }
    pairs = diff_snapshots(current, snapshots[cutover_id])
    matched = {
        record_id: row_no
        for record_id, row_no, outcome in pairs
        if outcome == "UNCHANGED"
    }
    history = [
        dict(zip(MOVEMENTS.history_types, row))
        for row in replay({n: snapshots[n] for n in (*prior_ids, cutover_id)})
    ]
    for version in history:
        row_no = matched.get(version["record_id"], version["source_row"])
        version["txn_id"] = (
            txn_ids[cutover_id, row_no] if version["is_current"] else None
        )
    later = {
        n: {row: (*values, txn_ids[n, row]) for row, values in rows.items()}
        for n, rows in snapshots.items()
        if n > cutover_id
    }
    return [
        (*row[:2], row[10], *row[2:10], *row[11:])
        for row in replay(later, history, (*MOVEMENTS.values, "txn_id"))
    ]


def greedy_pairs(old, new):
    """Return (old row, new row, difference) from two mappings of row number to amount, pairing the closest first."""
    old, new, pairs = dict(old), dict(new), []
    for difference, old_row, new_row in sorted(
        (abs(old[i] - new[j]), i, j) for i in old for j in new
    ):
        if old_row in old and new_row in new:
            pairs.append((old_row, new_row, difference))
            del old[old_row], new[new_row]
    return pairs
