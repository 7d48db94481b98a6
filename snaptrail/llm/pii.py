"""Replace personal data and secrets by keyed stand-ins that are consistent over the whole corpus.

A stand-in is a function of the key, the entity and an attempt number, so any task can make it. Spark
checks the stand-ins of all distinct entities against each other and against the real values, and
gives those that collide further attempts. Only these exceptions are joined back to the documents.
The tables on the way hold keyed tags and formats, never the values.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, inline, lit, struct

from snaptrail.llm.blocks import map_values
from snaptrail.llm.columns import (
    text_bytes,
    text_digest,
    temp_column_name,
    join_on_digest,
)
from snaptrail.llm.corpus import broadcast_if_small
from snaptrail.llm.pii_detection import find_mentions, replace_spans
from snaptrail.llm.surrogates import (
    Entity,
    SurrogateFormat,
    generate_surrogate,
    build_entity,
    keyed_tag,
    format_surrogate,
)
from snaptrail.sources import scratch

MAX_ATTEMPTS = 64

FORM_TYPE = (
    f"struct<{', '.join(f'{name}: string' for name in SurrogateFormat._fields)}>"
)
ENTITIES_TYPE = f"array<struct<tag: binary, value_tag: binary, form: {FORM_TYPE}>>"
REWRITTEN_TYPE = (
    "struct<text: string, spans: array<struct<start: int, end: int, kind: string>>>"
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    spans: str | None = "surrogates",
) -> DataFrame:
    """Replace PII and secrets in ``text_col`` with surrogates.

    If ``spans`` is set, adds a column of that name with the ``start``, ``end`` and ``kind`` of each
    surrogate in the output text.

    Detects email and IP addresses; phone, card, account and social security numbers; password and
    token assignments; and person names in Latin, Cyrillic and Greek script that follow a title or
    start with a known given name.

    Surrogates preserve the type, script, gender, case, separators and checksum of the original.
    All mentions of an entity map to the same surrogate, regardless of spelling or location.
    Distinct entities get distinct surrogates, and none equals a value detected in the corpus; if a
    format runs out of unused values, a longer surrogate is generated. The mapping depends only on
    the key and the set of entities. Null texts and texts with no matches are left unchanged.
    """
    if not key:
        raise ValueError("The key must not be empty")
    retries_col = temp_column_name()
    rewritten_col = temp_column_name()
    retries = scratch.save_result(
        lambda: _retries_per_text(docs, key, text_col).toDF("digest", retries_col)
    )
    udf_input = struct(
        text_bytes(text_col).alias("bytes"), col(retries_col).alias("retries")
    )
    joined_df = join_on_digest(docs, text_col, broadcast_if_small(retries))
    joined_df = joined_df.withColumn(
        rewritten_col,
        map_values(udf_input, partial(_pseudonymize_text, key=key), REWRITTEN_TYPE),
    )
    output_cols = {text_col: coalesce(f"{rewritten_col}.text", text_col)} | (
        {spans: col(f"{rewritten_col}.spans")} if spans else {}
    )
    return joined_df.withColumns(output_cols).drop(retries_col, rewritten_col)


def _retries_per_text(docs: DataFrame, key: bytes, text_col: str) -> DataFrame:
    """Return the ``tag`` and ``attempt`` of entities whose first surrogate collided, grouped by text digest."""
    entities = map_values(
        text_bytes(text_col), partial(_extract_entities, key=key), ENTITIES_TYPE
    )
    entities_df = docs.select(
        text_digest(text_col).alias("digest"), entities.alias("found")
    )
    mentions_df = scratch.save(entities_df.select("digest", inline("found"))).frame
    retried = scratch.save_result(
        _resolve_collisions, mentions_df.drop("digest").distinct(), key
    )
    retries = collect_set(struct(F.hex("tag").alias("tag"), "attempt"))
    return (
        mentions_df.join(broadcast_if_small(retried), "tag")
        .groupBy("digest")
        .agg(retries)
    )


def _resolve_collisions(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Retry until every entity has a unique surrogate. Ties for an unused value go to the lowest tag."""
    pending_df = scratch.save(entities_df).frame
    # Reserved values get an empty tag, which sorts first, so they are never assigned to an entity.
    reserved_dfs = [pending_df.selectExpr("value_tag AS claim")]
    resolved_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = map_values(
            struct("tag", "form"),
            partial(_compute_surrogate_tag, key=key, attempt=attempt),
            "binary",
        )
        candidates_df = pending_df.select(candidate.alias("claim"), "tag")
        candidates_df = candidates_df.union(
            reduce(DataFrame.union, reserved_dfs).withColumn("tag", lit(b""))
        )
        accepted_df = (
            candidates_df.groupBy("claim")
            .agg(F.min("tag").alias("tag"))
            .where("length(tag) > 0")
        )
        result = scratch.save(
            pending_df.join(accepted_df, "tag", "left"),
            losers=expr("count_if(claim IS NULL)"),
        )
        assigned_df = result.frame.where("claim IS NOT NULL")
        resolved_dfs.append(assigned_df.select("tag", lit(attempt).alias("attempt")))
        if not result.measured["losers"]:
            return reduce(DataFrame.union, resolved_dfs).where("attempt > 0")
        reserved_dfs.append(assigned_df.select("claim"))
        pending_df = result.frame.where("claim IS NULL").drop("claim")
    raise RuntimeError(
        f"Some entities have no free stand-in after {MAX_ATTEMPTS} attempts"
    )


def _extract_entities(raw: bytes, key: bytes) -> list[Entity]:
    text = raw.decode(errors="replace")
    return sorted(
        {
            build_entity(mention, text[mention.start : mention.end], key)
            for mention in find_mentions(text)
        }
    )


def _compute_surrogate_tag(entity: dict, key: bytes, attempt: int) -> bytes:
    return keyed_tag(
        key,
        generate_surrogate(entity["tag"], SurrogateFormat(**entity["form"]), attempt),
    )


def _pseudonymize_text(
    row: dict, key: bytes
) -> tuple[str | None, list[tuple[int, int, str]]]:
    text = row["bytes"].decode(errors="replace")
    attempts = {
        bytes.fromhex(retry["tag"]): retry["attempt"] for retry in row["retries"] or ()
    }
    replacements, spans, offset = [], [], 0
    for mention in find_mentions(text):
        original = text[mention.start : mention.end]
        entity = build_entity(mention, original, key)
        surrogate = format_surrogate(
            mention.kind,
            original,
            generate_surrogate(entity.tag, entity.form, attempts.get(entity.tag, 0)),
        )
        replacements.append((mention.start, mention.end, surrogate))
        spans.append(
            (
                mention.start + offset,
                mention.start + offset + len(surrogate),
                mention.kind,
            )
        )
        offset += len(surrogate) - len(original)
    return replace_spans(text, replacements) if replacements else None, spans
