"""Catalogue assistant jobs over the question log.

The log is tagged and answered in bulk: brand mentions come from an
equi-join on text grams, intents from one rule expression, and each
intent's answer is computed once over the catalogue and attached to every
question that asked for it.  The catalogue work does not grow with the
number of questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.functions.text import fold_case
from specmart.operators import aggregate as agg
from specmart.operators import questions as qa
from specmart.operators import rank
from specmart.plans import feed, market
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.schema import ACCELERATION, BATTERY, CHARGING, EFFICIENCY, RANGE, SPEED, WHITESPACE_CLASS
from specmart.session import materialize
from specmart.sources.feed import read_questions


def tagged_questions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(distinct questions, mentions, vehicles) of a data folder."""
    v = load_vehicles(spark, data_dir)
    qs = qa.distinct_questions(read_questions(spark, data_dir))
    mentions = qa.brand_mentions(qs, qa.known_brands(v))
    return qs, mentions, v


def question_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands found in each question, longest name first."""
    _, mentions, _ = tagged_questions(spark, data_dir)
    return mentions


_BLANK = f"(text IS NULL OR regexp_matches(text, '^{WHITESPACE_CLASS}*$'))"

_MENTIONS_CTE = f"""
, q AS (SELECT question_id, any_value(text) AS text, any_value(asked_at) AS asked_at FROM questions GROUP BY question_id),
b AS (SELECT lower(brand) AS brand_key, min(row_id) AS fr FROM vehicles WHERE brand IS NOT NULL GROUP BY 1),
mm AS (SELECT q.question_id, b.brand_key,
              row_number() OVER (PARTITION BY q.question_id ORDER BY length(b.brand_key) DESC, b.fr, b.brand_key) AS mention_rank
       FROM q JOIN b ON length(b.brand_key) > 0 AND contains(lower(q.text), b.brand_key)
       WHERE NOT {_BLANK})
"""

QUESTION_BRAND_MENTIONS_SQL = with_vehicles(
    _MENTIONS_CTE + "SELECT question_id, brand_key, CAST(mention_rank AS INTEGER) AS mention_rank FROM mm"
)


def question_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intent of every distinct question, by the first matching rule."""
    qs, mentions, _ = tagged_questions(spark, data_dir)
    return qa.question_intents(qs, mentions).select("question_id", "intent", "n_mentions")


def _has_sql(*words: str) -> str:
    return "(" + " OR ".join(f"contains(lt, '{w}')" for w in words) + ")"


_SUP = _has_sql(*qa.SUPERLATIVE_WORDS)
_INF = _has_sql(*qa.INFERIOR_WORDS)
_INTENT_CASE = f"""CASE
  WHEN {_BLANK} THEN 'help'
  WHEN n >= 2 THEN 'compare_brands'
  WHEN n = 1 THEN 'brand_profile'
  WHEN contains(lt, 'brand') AND contains(lt, 'range') AND ({_SUP} OR {_INF}) THEN 'brands_by_range'
  WHEN contains(lt, 'range') AND {_has_sql('longest', 'highest', 'best', 'most', 'max')} THEN 'max_range'
  WHEN contains(lt, 'range') AND {_INF} THEN 'min_range'
  WHEN contains(lt, 'brand') AND {_has_sql('speed', 'fastest')} AND ({_SUP} OR {_INF}) THEN 'brands_by_speed'
  WHEN contains(lt, 'brand') AND contains(lt, 'battery') AND ({_SUP} OR {_INF}) THEN 'brands_by_battery'
  WHEN {_has_sql('speed', 'fastest', 'quickest')} AND ({_SUP} OR contains(lt, 'speed')) THEN 'max_speed'
  WHEN {_has_sql('acceleration', '0-100', '0 to 100')} THEN 'min_acceleration'
  WHEN contains(lt, 'battery') AND {_SUP} THEN 'max_battery'
  WHEN contains(lt, 'battery') AND {_INF} THEN 'min_battery'
  WHEN {_has_sql('efficien', 'consumption')} AND {_INF} THEN 'least_efficient'
  WHEN {_has_sql('efficien', 'consumption')} THEN 'most_efficient'
  WHEN contains(lt, 'range') AND contains(lt, 'battery') THEN 'range_battery_corr'
  WHEN contains(lt, 'brand') AND {_has_sql('compare', 'top', 'best', 'rank')} THEN 'top_brands'
  WHEN contains(lt, 'segment') THEN 'segments'
  WHEN {_has_sql('charging', 'charge')} THEN 'charging'
  ELSE 'snapshot' END"""

_INTENTS_CTE = (
    _MENTIONS_CTE
    + f""", qi AS (
  SELECT q.question_id, q.asked_at, q.text, lower(q.text) AS lt,
         CAST(coalesce((SELECT count(*) FROM mm WHERE mm.question_id = q.question_id), 0) AS INTEGER) AS n
  FROM q
), it AS (SELECT question_id, asked_at, {_INTENT_CASE} AS intent, n AS n_mentions FROM qi)
"""
)

QUESTION_INTENTS_SQL = with_vehicles(_INTENTS_CTE + "SELECT question_id, intent, n_mentions FROM it")


def brand_pair_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the first two brands named in questions naming two or more."""
    _, mentions, v = tagged_questions(spark, data_dir)
    multi = mentions.where(F.col("mention_rank") == 2).select("question_id")
    firsts = mentions.where(F.col("mention_rank") <= 2).join(multi, "question_id", "left_semi")
    profiles = market.brand_profile_of(v)
    return firsts.join(profiles, "brand_key").select(
        "question_id",
        "mention_rank",
        "brand_key",
        "display_brand",
        "n_models",
        "avg_range_km",
        "avg_top_speed_kmh",
        "avg_battery_kwh",
        "avg_efficiency_wh_per_km",
        "best_model",
        "best_range_km",
    )


BRAND_PAIR_COMPARE_SQL = with_vehicles(
    _MENTIONS_CTE
    + market.BRAND_PROFILE_CTE
    + """
SELECT mm.question_id, CAST(mm.mention_rank AS INTEGER) AS mention_rank, mm.brand_key, prof.display_brand,
       prof.n_models, prof.avg_range_km, prof.avg_top_speed_kmh, prof.avg_battery_kwh,
       prof.avg_efficiency_wh_per_km, prof.best_model, prof.best_range_km
FROM mm JOIN prof USING (brand_key)
WHERE mm.mention_rank <= 2 AND mm.question_id IN (SELECT question_id FROM mm WHERE mention_rank = 2)
"""
)


def daily_intent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions per UTC day of asking and intent."""
    qs, mentions, _ = tagged_questions(spark, data_dir)
    tagged = qa.question_intents(qs, mentions)
    day = F.date_from_unix_date(F.floor(F.unix_micros("asked_at") / F.lit(86_400_000_000)).cast("int"))
    return tagged.groupBy(day.alias("day"), "intent").agg(F.count_distinct("question_id").alias("n_questions"))


DAILY_INTENT_COUNTS_SQL = with_vehicles(
    _INTENTS_CTE
    + """SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, intent, count(DISTINCT question_id) AS n_questions
FROM it GROUP BY ALL"""
)


# --- answers ----------------------------------------------------------------

def _answer_rows(df: DataFrame, key: str, subject, metrics: dict[str, str], rank=None) -> DataFrame:
    """Long answer rows ``(answer_key, rank, subject, metric, value)``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics.items()])
    return df.select(
        F.lit(key).alias("answer_key"),
        (rank if rank is not None else F.lit(1)).cast("int").alias("rank"),
        subject.cast("string").alias("subject"),
        F.inline(pairs),
    )


def catalogue_answers(v: DataFrame) -> DataFrame:
    """Every intent's answer data, computed once: a small long-format table."""
    parts = []
    means = (
        v.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.avg(RANGE).alias(RANGE), F.avg(SPEED).alias(SPEED), F.avg(BATTERY).alias(BATTERY))
    )
    means = materialize(means, "brand-means")
    for intent, metric in (("brands_by_range", RANGE), ("brands_by_speed", SPEED), ("brands_by_battery", BATTERY)):
        for direction, ascending in (("top", False), ("bottom", True)):
            ranked = agg.rank_groups(means.select("brand", metric), "brand", metric, ascending, 5)
            parts.append(
                _answer_rows(ranked, f"{intent}:{direction}", F.col("brand"), {f"mean_{metric}": "mean_value"}, F.col("rank"))
            )
    top = agg.rank_groups(means.select("brand", RANGE), "brand", RANGE, False, 5)
    parts.append(_answer_rows(top, "top_brands", F.col("brand"), {f"mean_{RANGE}": "mean_value"}, F.col("rank")))
    records = feed.record_holders_of(v, VEHICLE_FIGURES)
    record_intents = {
        "max_range": "max_range_km",
        "min_range": "min_range_km",
        "max_speed": "max_top_speed_kmh",
        "min_acceleration": "min_acceleration_0_100_s",
        "max_battery": "max_battery_capacity_kWh",
        "min_battery": "min_battery_capacity_kWh",
        "least_efficient": "max_efficiency_wh_per_km",
        "most_efficient": "min_efficiency_wh_per_km",
    }
    label = F.when(F.col("brand").isNotNull() & F.col("model").isNotNull(), F.concat_ws(" ", "brand", "model"))
    intent_of = F.create_map(*[F.lit(x) for intent, record in record_intents.items() for x in (record, intent)])
    figures = [
        F.struct(metric.alias("metric"), F.col(c).cast("double").alias("value"))
        for metric, c in [(F.col("record"), "value"), *((F.lit(c), c) for c in ("row_id", *VEHICLE_FIGURES))]
    ]
    held = records.withColumn("answer_key", intent_of[F.col("record")]).where("answer_key IS NOT NULL")
    parts.append(
        held.select("answer_key", F.lit(1).alias("rank"), label.alias("subject"), F.inline(F.array(*figures)))
    )
    from specmart.operators import distribution as dist

    corr = dist.corr_pair(v, RANGE, BATTERY)
    parts.append(_answer_rows(corr, "range_battery_corr", F.lit(None), {"r": "r", "n_rows": "n_rows"}))
    seg = market.segment_ranking_of(v)
    parts.append(
        _answer_rows(
            seg,
            "segments",
            F.col("segment_category"),
            {"avg_range_km": "avg_range_km", "avg_battery_kwh": "avg_battery_kwh", "avg_top_speed_kmh": "avg_top_speed_kmh"},
            F.col("rank"),
        )
    )
    ch = market.charging_kpis_of(v)
    ch_label = F.when(F.col("max_brand").isNotNull() & F.col("max_model").isNotNull(), F.concat_ws(" ", "max_brand", "max_model"))
    parts.append(_answer_rows(ch, "charging", ch_label, {"min_kw": "min_kw", "max_kw": "max_kw", "avg_kw": "avg_kw"}))
    snap = v.agg(
        agg.count_all().alias("n_models"),
        F.count_distinct("brand").alias("n_brands"),
        F.avg(RANGE).alias("avg_range_km"),
        F.avg(BATTERY).alias("avg_battery_kwh"),
        F.avg(SPEED).alias("avg_top_speed_kmh"),
    )
    parts.append(
        _answer_rows(snap, "snapshot", F.lit(None), {c: c for c in ("n_models", "n_brands", "avg_range_km", "avg_battery_kwh", "avg_top_speed_kmh")})
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Figures that an answer gives of a record-holding vehicle.
VEHICLE_FIGURES = [RANGE, SPEED, BATTERY, EFFICIENCY]
PROFILE_METRICS = ["n_models", "avg_range_km", "avg_top_speed_kmh", "avg_battery_kwh", "avg_efficiency_wh_per_km", "best_range_km"]


ANSWER_VEHICLE_COLUMNS = [
    "row_id", "brand", "model", "range_km", "top_speed_kmh", "battery_capacity_kWh",
    "efficiency_wh_per_km", "acceleration_0_100_s", "fast_charging_power_kw_dc", "segment_category",
]


def answer_questions_of(qs: DataFrame, mentions: DataFrame, v: DataFrame) -> DataFrame:
    """``(question_id, intent, rank, subject, metric, value)`` for the whole log.

    Catalogue-wide answers are one small table joined by answer key; brand
    answers join the question's mentions to the per-brand profiles by brand
    key.  A question whose intent has no data (``help``) keeps one row with
    null answer columns.  The tagged log, the mentions and the needed
    vehicle columns are each materialized once, since several answer
    branches read them.
    """
    vc = materialize(v.select(*ANSWER_VEHICLE_COLUMNS))
    mc = materialize(mentions)
    tagged = qa.question_intents(qs, mc)
    key = F.when(
        F.col("intent").isin("brands_by_range", "brands_by_speed", "brands_by_battery"),
        F.concat(F.col("intent"), F.lit(":"), F.when(F.col("inferior"), F.lit("bottom")).otherwise(F.lit("top"))),
    ).otherwise(F.col("intent"))
    keyed = materialize(tagged.select("question_id", "intent", key.alias("answer_key")))
    general = keyed.join(catalogue_answers(vc), "answer_key").select(
        "question_id", "intent", "rank", "subject", "metric", "value"
    )
    profiles = market.brand_profile_of(vc)
    # The longest range is that of a model, which the answer names.
    model = F.concat_ws(" ", "display_brand", "best_model")
    subject = {m: model if m == "best_range_km" else F.col("display_brand") for m in PROFILE_METRICS}
    figures = [
        F.struct(subject[m].alias("subject"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in PROFILE_METRICS
    ]
    prof_long = profiles.select("brand_key", F.inline(F.array(*figures)))
    brand_q = keyed.where(F.col("intent").isin("compare_brands", "brand_profile"))
    wanted = brand_q.join(mc, "question_id").where(
        (F.col("mention_rank") <= 2) & ((F.col("intent") == "compare_brands") | (F.col("mention_rank") == 1))
    )
    per_brand = wanted.join(prof_long, "brand_key").select(
        "question_id", "intent", F.col("mention_rank").alias("rank"), "subject", "metric", "value"
    )
    answered = materialize(general.unionByName(per_brand))
    no_data = keyed.join(answered.select("question_id"), "question_id", "left_anti").select(
        "question_id",
        "intent",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("double").alias("value"),
    )
    return answered.unionByName(no_data)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and answer the whole question log with the data behind each answer."""
    qs, mentions, v = tagged_questions(spark, data_dir)
    return answer_questions_of(qs, mentions, v)


# The record that the reply to each intent names a vehicle for.
REPLY_RECORDS = [
    ("max_range", "max", RANGE),
    ("min_range", "min", RANGE),
    ("max_speed", "max", SPEED),
    ("min_acceleration", "min", ACCELERATION),
    ("max_battery", "max", BATTERY),
    ("min_battery", "min", BATTERY),
    ("least_efficient", "max", EFFICIENCY),
    ("most_efficient", "min", EFFICIENCY),
    ("charging", "max", CHARGING),
]
REPLY_COLUMNS = ["row_id", "brand", "model", RANGE, SPEED, BATTERY, EFFICIENCY, ACCELERATION, CHARGING]


def answer_vehicles_of(qs: DataFrame, mentions: DataFrame, v: DataFrame) -> DataFrame:
    """The vehicles that replies name: record holders, or mentioned brands' longest-range models.

    ``position`` is the rank of the brand's mention, else 1.  A figure that no vehicle has
    names none.
    """
    v, mentions = materialize(v.select(*REPLY_COLUMNS), "vehicles"), materialize(mentions, "mentions")
    tagged = materialize(qa.question_intents(qs, mentions).select("question_id", "intent"), "intents")
    holders = rank.extreme_rows(v, REPLY_RECORDS, REPLY_COLUMNS).where("row_id IS NOT NULL")
    records = tagged.join(holders.withColumnRenamed("record", "intent"), "intent")
    longest = (
        v.where("brand IS NOT NULL")
        .groupBy(fold_case("brand").alias("brand_key"))
        .agg(agg.arg_max_struct(RANGE, REPLY_COLUMNS, "row_id").alias("held"))
        .select("brand_key", *[F.col("held")[c].alias(c) for c in REPLY_COLUMNS])
        .where("row_id IS NOT NULL")
    )
    named = tagged.join(mentions, "question_id").where(
        "(intent = 'compare_brands' AND mention_rank <= 2) OR (intent = 'brand_profile' AND mention_rank = 1)"
    )
    return records.select("question_id", F.lit(1).alias("position"), "intent", *REPLY_COLUMNS).unionByName(
        named.join(longest, "brand_key").select(
            "question_id", F.col("mention_rank").alias("position"), "intent", *REPLY_COLUMNS
        )
    )


def question_answer_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle that the reply to a logged question names, with the figures it quotes."""
    qs, mentions, v = tagged_questions(spark, data_dir)
    return answer_vehicles_of(qs, mentions, v)


_REPLY_LIST = ", ".join(REPLY_COLUMNS)
QUESTION_ANSWER_VEHICLES_SQL = with_vehicles(
    _INTENTS_CTE
    + ", rec AS ("
    + " UNION ALL ".join(
        f"(SELECT '{intent}' AS intent, {_REPLY_LIST} FROM vehicles WHERE {col} IS NOT NULL "
        f"ORDER BY {col} {'DESC' if kind == 'max' else 'ASC'}, row_id LIMIT 1)"
        for intent, kind, col in REPLY_RECORDS
    )
    + f"""),
top AS (SELECT lower(brand) AS brand_key, {_REPLY_LIST} FROM vehicles WHERE brand IS NOT NULL AND range_km IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lower(brand) ORDER BY range_km DESC, row_id) = 1)
SELECT question_id, 1 AS position, intent, {_REPLY_LIST} FROM it JOIN rec USING (intent)
UNION ALL
SELECT question_id, CAST(mention_rank AS INTEGER), intent, {_REPLY_LIST} FROM it JOIN mm USING (question_id)
JOIN top USING (brand_key)
WHERE (intent = 'compare_brands' AND mention_rank <= 2) OR (intent = 'brand_profile' AND mention_rank = 1)"""
)
