"""Detect duplicate posts published under different offer ids.

Two offers match if they have the same employer, the same set of title words and a town in common, and were
created at most a week apart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from offerlake.functions.offers import office_town_codes
from offerlake.functions.text import title_words
from offerlake.operators.components import connected_components
from offerlake.operators.ordered import OrderedGroups, max_aggregate, lowest, total
from offerlake.operators.skew import lookup_join
from offerlake.operators.subsets import join_wide, with_subsets
from offerlake.protocol import PAGED, RANGE
from offerlake.workspace import materialize

MAX_GAP_MICROS = 7 * SECONDS_PER_DAY * MICROS_PER_SECOND

# Offers with few towns are always expanded into all town subsets, and those with very many never are. In between, an
# offer is expanded if it has fewer subsets than the pairs it would otherwise form. The result is the same either way.
FEW_TOWNS, MAX_SUBSET_TOWNS = 5, 12

_JOB_KEY = ["employer_id", "title"]
_POST_COLUMNS = [*_JOB_KEY, "offer_id", "source", "created"]
_WEEK_EXPR = f"(created - pmod(created, {MAX_GAP_MICROS})) DIV {MAX_GAP_MICROS}"
_COMPARABLE_FILTER = "employer_id IS NOT NULL AND created IS NOT NULL AND title != ''"

# Timeline event types in tie-breaking order, which makes the window around a paged offer inclusive at both ends.
_WEEK_BEFORE, _PAGED_OFFER, _RANGE_OFFER, _WEEK_AFTER = range(4)
_DIRECTION_EXPR = (
    f"CASE event WHEN {_WEEK_BEFORE} THEN -1 WHEN {_WEEK_AFTER} THEN 1 ELSE 0 END"
)


def match_cross_source_offers(offers: DataFrame) -> DataFrame:
    """Link each paged offer to the matching range offer nearest in time, and count all matching range offers.

    To avoid a pairwise join, both sources are placed on shared timelines. The number of range offers within a week is
    then the difference of two running counts, and the nearest is either the previous or the next one.
    """
    posts = _prune_towns(_prepare_posts(offers).where(_COMPARABLE_FILTER))
    is_range = F.col("event") == _RANGE_OFFER
    timelines = OrderedGroups.of(
        _timeline_events(posts), [*_JOB_KEY, "subset"], ["at", "event", "offer_id"]
    ).fold(
        earlier={
            "n_before": total(is_range.cast("int")),
            "before": max_aggregate(
                F.when(is_range, F.struct("at", F.bitwise_not("offer_id"), "offer_id"))
            ),
        },
        later={"after": lowest(F.when(is_range, F.struct("at", "offer_id")))},
    )
    neighbours = (
        f"if({side} IS NULL, NULL, named_struct('gap', abs({side}.at - at), 'offer_id', {side}.offer_id))"
        for side in ("before", "after")
    )
    matches = (
        timelines.rows.where(~is_range)
        .groupBy(F.col("offer_id").alias("paged_offer_id"))
        .agg(
            F.expr(
                f"min(if(event = {_PAGED_OFFER}, least({', '.join(neighbours)}), NULL)).offer_id AS range_offer_id"
            ),
            F.expr(f"sum(sign * {_DIRECTION_EXPR} * n_before) AS n_candidates"),
        )
    )
    return matches.where("n_candidates > 0")


def cluster_duplicate_offers(offers: DataFrame) -> DataFrame:
    """Cluster offers into vacancies: connected components of matching offers, labelled by their lowest offer id."""
    posts = _prepare_posts(offers)
    offer_runs = materialize(_assign_repost_runs(posts.where(_COMPARABLE_FILTER)))
    # An offer in several towns links its runs. Rebalancing co-locates each job's links while splitting skewed jobs.
    links = (
        offer_runs.where("size(runs) > 1")
        .hint("rebalance", *_JOB_KEY)
        .sortWithinPartitions(_JOB_KEY)
    )
    components = connected_components(
        links.selectExpr("array_min(runs) AS lowest", "explode(runs) AS run")
    )
    labels = lookup_join(
        offer_runs.selectExpr("offer_id", "array_min(runs) AS node"),
        components,
        ["node"],
        "left",
    )
    vacancy_id = F.coalesce("component", "node", "offer_id").alias("vacancy_id")
    assigned = materialize(
        posts.join(labels, "offer_id", "left").select("offer_id", "source", vacancy_id)
    )
    sizes = assigned.groupBy("vacancy_id").agg(
        F.count("*").alias("n_offers"),
        F.count_distinct("source").cast("int").alias("n_sources"),
    )
    with_sizes = lookup_join(
        assigned, sizes.where("n_offers > 1"), ["vacancy_id"], "left"
    )
    return with_sizes.select("offer_id", "vacancy_id", "n_offers", "n_sources").fillna(
        1, ["n_offers", "n_sources"]
    )


def _prepare_posts(offers: DataFrame) -> DataFrame:
    title = F.array_join(title_words(F.col("title")), " ").alias("title")
    created = epoch_micros(F.col("created_at")).alias("created")
    towns = office_town_codes().alias("towns")
    return materialize(
        offers.select("offer_id", "source", "employer_id", title, towns, created)
    )


def _prune_towns(posts: DataFrame) -> DataFrame:
    """Prune each offer's `towns` without changing which offers from different sources share a town.

    Towns where only one source lists the job are dropped, as are offers left without towns. Towns with identical range
    offers are merged and keyed by a 128-bit fingerprint of those offers. An offer is flagged `is_wide` if its town
    subsets outnumber its share of the (paged offer, range town set) pairs that a direct join would produce.
    """
    town_key = [*_JOB_KEY, "town"]
    is_range = F.col("source") == RANGE
    offer_towns = posts.selectExpr(
        *_POST_COLUMNS, "xxhash64(towns) AS town_set", "explode(towns) AS town"
    )
    fingerprint_parts = (
        F.bit_xor(F.when(is_range, F.xxhash64(F.lit(seed), "offer_id")))
        for seed in (1, 2)
    )
    town_stats = offer_towns.groupBy(town_key).agg(
        F.concat_ws(" ", *fingerprint_parts).alias("fingerprint"),
        F.count_if(is_range).alias("n_range"),
        F.count_if(F.col("source") == PAGED).alias("n_paged"),
        F.approx_count_distinct(F.when(is_range, F.col("town_set")), rsd=0.2).alias(
            "n_sets"
        ),
    )
    shared_towns = lookup_join(
        offer_towns,
        materialize(town_stats.where("n_range > 0 AND n_paged > 0")),
        town_key,
    )
    estimated_pairs = F.when(is_range, F.expr("n_paged / n_range")).otherwise(
        1
    ) * F.col("n_sets")
    pruned = shared_towns.groupBy(_POST_COLUMNS).agg(
        F.sort_array(F.collect_set("fingerprint")).alias("towns"),
        F.sum(estimated_pairs).alias("n_pairs"),
    )
    max_towns = F.expr(
        f"least(greatest(log2(n_pairs), {FEW_TOWNS}), {MAX_SUBSET_TOWNS})"
    )
    return materialize(
        pruned.select(
            *_POST_COLUMNS, "towns", (F.size("towns") > max_towns).alias("is_wide")
        )
    )


def _timeline_events(posts: DataFrame) -> DataFrame:
    """Expand offers into timeline events, such that `sign` sums to one over the timelines a matching pair shares.

    Each town subset has a timeline, signed by the inclusion-exclusion principle. A range offer emits one event per
    timeline, and a paged offer emits three: its creation and both ends of the two-week window around it.
    """
    sign = "if(subset_size & 1 = 1, 1, -1) AS sign"
    by_subset = with_subsets(
        posts.where("NOT is_wide"), "towns", MAX_SUBSET_TOWNS
    ).selectExpr(*_POST_COLUMNS, "subset", sign)
    event_types = F.when(F.col("source") == RANGE, F.lit([_RANGE_OFFER])).otherwise(
        F.lit([_WEEK_BEFORE, _PAGED_OFFER, _WEEK_AFTER])
    )
    events = by_subset.union(_match_by_full_set(posts)).withColumn(
        "event", F.explode(event_types)
    )
    return events.withColumn(
        "at", F.expr(f"created + {_DIRECTION_EXPR} * {MAX_GAP_MICROS}")
    ).drop("source", "created")


def _match_by_full_set(posts: DataFrame) -> DataFrame:
    """Key timelines by the range offer's full town set when either offer has too many towns to enumerate subsets."""
    paged_offers, range_offers = (
        posts.where(F.col("source") == source) for source in (PAGED, RANGE)
    )
    adjacent_weeks = (
        f"explode(array({_WEEK_EXPR} - 1, {_WEEK_EXPR}, {_WEEK_EXPR} + 1)) AS week"
    )
    town_sets = range_offers.selectExpr(
        *_JOB_KEY, "towns AS range_towns", "is_wide AS range_is_wide", adjacent_weeks
    ).distinct()
    paged_matches = join_wide(
        paged_offers.selectExpr("*", f"{_WEEK_EXPR} AS week", "explode(towns) AS town"),
        town_sets.withColumn("town", F.explode("range_towns")),
        [*_JOB_KEY, "town", "week"],
        F.col("is_wide"),
        F.col("range_is_wide"),
    ).where("town = array_min(array_intersect(towns, range_towns))")
    combined = paged_matches.select(*_POST_COLUMNS, "range_towns").union(
        range_offers.select(*_POST_COLUMNS, "towns")
    )
    # Subset keys start with a number, so they never collide with the JSON array used as a full set's key.
    return combined.selectExpr(
        *_POST_COLUMNS, "binary(to_json(range_towns)) AS subset", "1 AS sign"
    )


def _assign_repost_runs(posts: DataFrame) -> DataFrame:
    """Return the `runs` of each offer that has a match: the unbroken repost sequences it belongs to, one per town.

    Offers are bucketed by week. All offers for a job and town within one week match, and two weeks connect if the last
    offer of one matches the first of the next. This way only weekly buckets are sorted, never individual offers.
    """
    town_key = [*_JOB_KEY, "town"]
    offer_towns = posts.selectExpr(
        *_POST_COLUMNS, f"{_WEEK_EXPR} AS week", "explode(towns) AS town"
    )
    weeks = offer_towns.groupBy(*town_key, "week").agg(
        F.min("created").alias("first"),
        F.max("created").alias("last"),
        F.min("offer_id").alias("lowest_id"),
        F.count("*").alias("n_offers"),
    )
    week_window = Window.partitionBy(town_key).orderBy("week")
    with_gaps = weeks.withColumn(
        "gap", F.col("first") - F.lag("last").over(week_window)
    )
    numbered = with_gaps.withColumn(
        "run_no", F.count_if(F.col("gap") > MAX_GAP_MICROS).over(week_window)
    )
    run_window = Window.partitionBy(*town_key, "run_no")
    runs = numbered.withColumns(
        {
            "run": F.min("lowest_id").over(run_window),
            "n_offers": F.sum("n_offers").over(run_window),
        }
    )
    repost_runs = materialize(
        runs.where("n_offers > 1").select(*town_key, "week", "run")
    )
    offer_runs = lookup_join(offer_towns, repost_runs, [*town_key, "week"])
    return offer_runs.groupBy("offer_id", *_JOB_KEY).agg(
        F.collect_set("run").alias("runs")
    )
