"""Pseudonymize PII and credentials with realistic surrogate values.

Surrogates are derived deterministically from a secret key, so all mentions of an entity get the
same one without a lookup. They are checked for collisions with each other and with every detected
real value, and the few that collide are regenerated. Only those overrides, and names whose gender
is inferred from elsewhere in the corpus, are joined back to the documents.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardhouse.llm.arrays import iter_text_slices
from wardhouse.llm.entities import Mention, find_mentions
from wardhouse.llm.frames import (
    unique_column_name,
    join_materialized,
    apply_text_udf,
    text_or_empty,
    working_space,
)
from wardhouse.llm.names import FEMALE_NAME, GIVEN_NAME, MALE_NAME
from wardhouse.llm.surrogates import invent, match_original_format
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup
from wardhouse.sources.scratch import materialize

MAX_ATTEMPTS = 64

_VALUES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "entities": _SPANS_TYPE})


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` with surrogates and record their spans in ``entities``.

    Replaces names, email, IP and MAC addresses, phone, card, account and social security numbers,
    and secrets. All mentions of an entity get the same surrogate, formatted to match each mention.
    Surrogates are unique per entity and never equal a real value in the corpus. Each span has a
    ``kind`` and zero-based ``start`` and ``end`` (exclusive) code point offsets into the new text.

    A given name of unknown gender, such as one after "Dr.", is assigned the gender it has in the
    most texts. Ties resolve to female.

    Keep ``key`` secret, since anyone who has it can test guesses at the original values. It
    defaults to a digest of all detected values, which is deterministic but changes with the corpus
    and is only as hard to guess as those values combined. Raises ``RuntimeError`` if a number
    format runs out of unused values.

    Null text stays null, and text without entities is unchanged. Duplicate rows get the same
    result. When surrogates collide, the entity that sorts first keeps the value. ``doc_id`` is not
    required, and all other columns pass through.
    """
    with working_space(docs.sparkSession) as persist:
        detected_entities = apply_text_udf(
            _extract_distinct_entities, from_arrow_type(_VALUES_TYPE)
        )
        mentions = _resolve_name_genders(
            materialize(
                docs.select(
                    F.xxhash64("text").alias("text_hash"), F.inline(detected_entities)
                )
            )
        )
        entities = materialize(mentions.select("kind", "value").distinct())
        key = key or _digest(entities)
        overrides = persist(
            lookup(
                mentions,
                _resolve_surrogate_collisions(entities, key),
                ["kind", "value"],
                "left",
            )
            .where("attempt IS NOT NULL OR kind <> found_as")
            .groupBy("text_hash")
            .agg(F.collect_set(F.struct("found_as", "value", "kind", "attempt")))
        )
    temp_col = unique_column_name(docs, "work")
    rewrite_udf = F.arrow_udf(
        _make_rewriter(key), from_arrow_type(_REWRITE_RESULT_TYPE)
    )
    return (
        join_materialized(
            docs, F.xxhash64("text"), overrides.toDF("text_hash", temp_col), "left"
        )
        .withColumn(temp_col, rewrite_udf(text_or_empty(), temp_col))
        .withColumns(
            {
                "text": F.coalesce(F.col(temp_col)["text"], "text"),
                "entities": F.col(temp_col)["entities"],
            }
        )
        .drop(temp_col)
    )


def _extract_distinct_entities(texts: pa.Array) -> pa.Array:
    values = [
        sorted({(m.kind, m.value) for m in mentions})
        for mentions in find_mentions(texts)
    ]
    return pa.array(values, _VALUES_TYPE)


def _resolve_name_genders(mentions: DataFrame) -> DataFrame:
    """Infer ``kind`` for given names of unknown gender, keeping the original in ``found_as``."""
    genders = (
        mentions.where(F.col("kind").isin(FEMALE_NAME, MALE_NAME))
        .groupBy("value")
        .agg(F.mode("kind", deterministic=True).alias("shown"))
    )
    inferred_kind = F.when(F.col("kind") == GIVEN_NAME, F.col("shown"))
    return lookup(mentions, genders, "value", "left").withColumns(
        {"found_as": F.col("kind"), "kind": F.coalesce(inferred_kind, "kind")}
    )


def _digest(entities: DataFrame) -> bytes:
    """Compute an order-independent 240-bit digest of all entities."""
    digest = F.sha2(F.concat_ws("\n", "kind", "value"), 256)
    parts = (
        F.conv(digest.substr(1 + 15 * part, 15), 16, 10).cast("long")
        for part in range(4)
    )
    return str(tuple(entities.agg(*map(F.bit_xor, parts)).first())).encode()


def _resolve_surrogate_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return entities whose first surrogate is unavailable, with the ``attempt`` that succeeded."""
    entity = F.struct("kind", "value")
    reserved = [entities.select(F.col("value").alias("stand_in"))]
    resolved, pending = [], entities
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.select(
            entity.alias("entity"),
            F.arrow_udf(_make_surrogate_generator(key, attempt), "string")(
                "kind", "value"
            ).alias("stand_in"),
        )
        assignments = (
            union_all([candidates, *reserved])
            .groupBy("stand_in")
            .agg(
                F.when(F.every(F.isnotnull("entity")), F.min("entity")).alias("winner")
            )
        )
        is_assigned = F.col("entity").eqNullSafe(F.col("winner"))
        results = materialize(
            lookup(candidates, assignments, "stand_in").select(
                "entity.*", "stand_in", is_assigned.alias("won")
            )
        )
        reserved.append(results.where("won").select("stand_in"))
        resolved.append(
            results.where("won").select(
                "kind", "value", F.lit(attempt).alias("attempt")
            )
        )
        pending = results.where("NOT won")
        if pending.isEmpty():
            return union_all(resolved).where(F.col("attempt") > 0)
    raise RuntimeError(f"{MAX_ATTEMPTS} attempts found no free {pending.first().kind}")


def _make_surrogate_generator(key: bytes, attempt: int):
    def generate_surrogates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        generate = partial(invent, key, attempt=attempt)
        return pa.array(
            map(generate, kinds.to_pylist(), values.to_pylist()), pa.string()
        )

    return generate_surrogates


def _make_rewriter(key: bytes):
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, overrides in batches:
            for row_slice in iter_text_slices(texts):
                rows = zip(
                    texts[row_slice],
                    find_mentions(texts[row_slice]),
                    overrides[row_slice].to_pylist(),
                )
                yield pa.array(
                    [_rewrite_text(key, *row) for row in rows], _REWRITE_RESULT_TYPE
                )

    return rewrite


def _rewrite_text(
    key: bytes, text: pa.Scalar, mentions: list[Mention], overrides: list[dict] | None
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text (``None`` if unchanged) and the spans of its surrogates."""
    if not mentions:
        return None, []
    original = text.as_py()
    overrides_by_entity = {
        (row["found_as"], row["value"]): (row["kind"], row["attempt"] or 0)
        for row in overrides or ()
    }
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, detected_kind, value in mentions:
        kind, attempt = overrides_by_entity.get(
            (detected_kind, value), (detected_kind, 0)
        )
        surrogate = match_original_format(
            invent(key, kind, value, attempt), kind, original[start:end]
        )
        parts += original[prev_end:start], surrogate
        spans.append((kind, start + shift, start + shift + len(surrogate)))
        prev_end = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, original[prev_end:]]), spans
