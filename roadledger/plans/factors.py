"""Circumstances that make accidents deadlier together than any part of the combination does.

Combinations are counted level by level: sets of k circumstances can only be
frequent if all their parts are, so each pass over the reports counts just the
sets that the pass before left possible. Inside a task every circumstance is a
bitmap over the reports of a batch, and a combination is the intersection of its
bitmaps. Only the counts leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import YES
from roadledger.session import scratch_path
from roadledger.sources.tables import read_table, write_table

#: Attributes of a report that count as circumstances.
REPORT_FACTORS = ("tipo_acidente", "cod_tempo", "cod_pavimento", "cod_regional", "local_sinalizado", "velocidade_permitida")
PERSON_FACTORS = ("pedestre", "embriaguez")
#: Combinations whose bitmaps are held at once.
SHARE = 20_000


def accident_factors(reports: DataFrame, vehicles: DataFrame, people: DataFrame, casualties: DataFrame) -> DataFrame:
    """Per report its circumstances as ``name=value`` (``fatores``) and whether somebody died (``fatal``)."""
    kinds = vehicles.filter(F.col("cod_especie").isNotNull()).groupBy("numero_boletim").agg(
        F.collect_set(F.concat(F.lit("cod_especie="), F.col("cod_especie").cast("string"))).alias("_veiculos")
    )
    roles = people.groupBy("numero_boletim").agg(*[F.bool_or(F.col(c) == YES).alias(f"_{c}") for c in PERSON_FACTORS])
    hour = F.hour("data_hora_boletim").cast("string")
    own = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in REPORT_FACTORS]
    own += [F.concat(F.lit("hora="), hour), *[F.when(F.col(f"_{c}"), F.lit(f"{c}={YES}")) for c in PERSON_FACTORS]]
    joined = reports
    for part in (kinds, roles, casualties.select("numero_boletim", "qtd_vitimas_fatais")):
        joined = joined.join(part, "numero_boletim", "left")
    factors = F.concat(F.array_compact(F.array(*own)), F.coalesce("_veiculos", F.array().cast("array<string>")))
    return joined.select(factors.alias("fatores"), F.coalesce(F.col("qtd_vitimas_fatais") >= 1, F.lit(False)).alias("fatal"))


def _counted(rows: DataFrame, names: list[str], sets: np.ndarray) -> np.ndarray:
    """Reports and fatal reports that hold each of ``sets`` (rows of places in ``names``)."""
    place = {n: i for i, n in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sets), 2), np.int64)
        for batch in batches:
            held = np.zeros((len(names), batch.num_rows), bool)
            factors = batch.column("fatores")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(factors.offsets.to_numpy()))
            at = np.array([place.get(f, -1) for f in factors.flatten().to_pylist()], int)
            held[at[at >= 0], owner[at >= 0]] = True
            bits, fatal = np.packbits(held, axis=1), np.packbits(batch.column("fatal").to_numpy(zero_copy_only=False))
            for start in range(0, len(sets), SHARE):
                chosen = sets[start : start + SHARE]
                both = bits[chosen[:, 0]]
                for column in chosen.T[1:]:
                    both &= bits[column]
                totals[start : start + SHARE, 0] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                totals[start : start + SHARE, 1] += np.bitwise_count(both & fatal).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array(totals[some, i]) for i in (0, 1)]], names=["conjunto", "n", "fatais"])

    counts = np.zeros((len(sets), 2), np.int64)
    sums = rows.mapInArrow(count, "conjunto long, n long, fatais long").groupBy("conjunto").agg(F.sum("n"), F.sum("fatais"))
    for number, n, fatal in sums.collect():  # one row per set
        counts[number] = n, fatal
    return counts


def _larger(frequent: dict[tuple[int, ...], tuple[int, int]]) -> np.ndarray:
    """Sets with one more member, all of whose parts are ``frequent``."""
    by_start: dict[tuple[int, ...], list[int]] = {}
    for members in sorted(frequent):
        by_start.setdefault(members[:-1], []).append(members[-1])
    size = len(next(iter(frequent), ())) + 1
    grown = [(*start, *pair) for start, ends in by_start.items() for pair in combinations(ends, 2)]
    return np.array([g for g in grown if all(part in frequent for part in combinations(g, size - 1))], int).reshape(-1, size)


def fatal_factor_combinations(spark: SparkSession, accidents: DataFrame, percent: int = 1) -> DataFrame:
    """Combinations that at least ``percent`` of 100 accidents hold and that are deadlier than all their parts.

    ``risco_relativo`` compares a combination's share of fatal accidents with
    that of all. A part is the combination without one of its circumstances.
    """
    rows = read_table(spark, write_table(accidents, scratch_path(spark, "factors")))
    n_all, fatal_all = rows.agg(F.count(F.lit(1)), F.count_if("fatal")).first()
    single = rows.select(F.explode("fatores").alias("fator"), "fatal").groupBy("fator")
    single = single.agg(F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("fatais")).filter(F.col("n") * 100 >= percent * n_all)
    known = sorted(single.collect(), key=lambda r: r.fator.encode())  # at most 100 / percent per circumstance of a report
    names = [r.fator for r in known]
    level = {(i,): (r.n, r.fatais) for i, r in enumerate(known)}
    found = []
    while len(sets := _larger(level)):
        counts = _counted(rows, names, sets).tolist()
        larger = {tuple(s): (n, f) for s, (n, f) in zip(sets.tolist(), counts, strict=True) if n * 100 >= percent * n_all}
        for members, (n, fatal) in larger.items():
            parts = [level[p] for p in combinations(members, len(members) - 1)]
            if all(fatal * part_n > part_fatal * n for part_n, part_fatal in parts):
                found.append((" + ".join(names[i] for i in members), n, fatal, fatal / n / (fatal_all / n_all)))
        level = larger
    return spark.createDataFrame(found, "fatores string, total_acidentes bigint, acidentes_fatais bigint, risco_relativo double")
