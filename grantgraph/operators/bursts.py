"""Bursts: the years in which markedly more documents used a word than usual.

Each year of a word is calm, with the word's usual share of documents, or a burst with twice that
share. The cheapest sequence of states is found by dynamic programming over the years, inside one
expression per word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage


def _cost(r: Column, d: Column, share: Column) -> Column:
    """What it costs to see a word in ``r`` of ``d`` documents if its share is ``share``."""
    return -(r * F.log(share) + (d - r) * F.log(1 - share))


def _path(cost: Column, bursts: Column, years: Column) -> Column:
    return F.struct(cost.alias("cost"), bursts.alias("bursts"), years.alias("years"))


def _then(path: Column, cost: Column, burst: bool) -> Column:
    return _path(path.cost + cost, path.bursts + int(burst), F.concat(path.years, F.array(F.lit(burst))))


def term_bursts(docs: DataFrame) -> DataFrame:
    """``term, first_year, last_year, strength`` for each unbroken run of burst years.

    ``docs`` has ``id, year, words``; years count in text order, NULL years not at all. A burst costs
    ln(number of years) to begin. Among equally cheap sequences the one with fewest burst years counts.
    ``strength`` is how much cheaper the run is as a burst than calm, without that cost. Words in
    half of all documents or more have no bursts. Only one row per word and year is shuffled
    after counting, however frequent the word is.
    """
    docs = cut_lineage(docs.where("year is not null").select("year", F.array_distinct("words").alias("words")))
    years = sorted(map(tuple, docs.groupBy("year").count().collect()))
    if not years:
        return docs.select(F.lit("").alias("term"), F.col("year").alias("first_year"), F.col("year").alias("last_year"), F.lit(0.0).alias("strength"))
    total, begin = sum(n for _, n in years), F.log(F.lit(float(len(years))))
    used = docs.select("year", F.explode("words").alias("term")).groupBy("term", "year").agg(F.count(F.lit(1)).alias("r"))
    terms = used.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "r"))).alias("r"), (F.sum("r") / total).alias("p")
    ).where("p < 0.5")
    sizes = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(n).alias("d")) for y, n in years])
    costs = F.transform(sizes, lambda x: F.struct(
        x.year.alias("year"),
        _cost(F.coalesce(F.col("r")[x.year], F.lit(0)), x.d, F.col("p")).alias("calm"),
        _cost(F.coalesce(F.col("r")[x.year], F.lit(0)), x.d, 2 * F.col("p")).alias("burst"),
    ))
    none = F.array().cast("array<boolean>")
    start = F.struct(_path(F.lit(0.0), F.lit(0), none).alias("calm"), _path(F.lit(float("inf")), F.lit(0), none).alias("burst"))

    def step(best: Column, year: Column) -> Column:
        begun = _path(best.calm.cost + begin, best.calm.bursts, best.calm.years)
        return F.struct(
            _then(F.least(best.calm, best.burst), year.calm, False).alias("calm"),
            _then(F.least(begun, best.burst), year.burst, True).alias("burst"),
        )

    best = F.aggregate("costs", start, step, lambda x: F.least(x.calm, x.burst).years)
    found = terms.select("term", costs.alias("costs")).select("term", "costs", best.alias("states"))
    found = found.where(F.exists("states", lambda x: x)).select("term", F.posexplode(F.arrays_zip("costs", "states")).alias("n", "x"))
    # Along one run, the place of a year and its number among the word's burst years rise together.
    place = F.row_number().over(Window.partitionBy("term").orderBy("n"))
    runs = found.where("x.states").select("term", "x.costs.*", (F.col("n") - place).alias("run"))
    return runs.groupBy("term", "run").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum(F.col("calm") - F.col("burst")).alias("strength")
    ).drop("run")
