"""Runnable jobs: each takes a session and the folder holding the four raw families.

Every job reads the whole raw tables and returns a DataFrame; staging, load and
refresh jobs and the exported analyses also write it as a table. They are thin: the work lives in the
plan and operator modules, which take DataFrames and can run on stored
tables just as well.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.model import POSITIONS_RAW, REPORTS_RAW, STAGED_PEOPLE, WAREHOUSE_TABLES, primary_key
from roadledger.plans import (
    analytics,
    audits,
    black_spots,
    breakdowns,
    documents,
    factors,
    linkage,
    recurrence,
    versions,
)
from roadledger.plans.warehouse import StoredWarehouse, Warehouse, audit, rebuild_warehouse, write_warehouse
from roadledger.session import scratch_path
from roadledger.sources import staging
from roadledger.sources.raw import RawFamilies, read_raw
from roadledger.sources.tables import export_result, new_version, read_table, write_table, write_tables


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_raw(spark, raw_dir)


def _streets(wh: Warehouse) -> DataFrame:
    """The street dimension, stored first: Spark then knows its size and can split the busiest street's mentions."""
    spark = wh.raw.streets.sparkSession
    return read_table(spark, write_table(wh.dimension("logradouro"), scratch_path(spark, "streets")))


def _stored(table: str, export: bool = False) -> Callable:
    """Makes a job write its result as ``table`` under ``root`` (a fresh folder by default) and return what it wrote.

    An exported result is one file, so that readers find its rows in order.
    """

    def keep(job: Callable[[SparkSession, str], DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
            path = f"{(root or scratch_path(spark, 'tables')).rstrip('/')}/{table}"
            result = job(spark, raw_dir)
            return read_table(spark, export_result(result.coalesce(1), path) if export else write_table(result, path))

        return run

    return keep


# staging ---------------------------------------------------------------------


def stage_reports(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Report rows that conform to the declared layout, typed, with inclusion time and source file.

    Kept as ``boletim_conforme`` under ``root``; rejected rows go to ``quarentena`` beside it.
    """
    wh, root = _wh(spark, raw_dir), root or scratch_path(spark, "tables")
    tables = {"boletim_conforme": wh.staged_reports, "quarentena": wh.quarantine}
    write_tables(tables, {name: f"{root}/{name}" for name in tables})
    return read_table(spark, f"{root}/boletim_conforme")


@_stored("logradouro_conforme")
def stage_streets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Street-mention rows with the eight fields the warehouse uses, as delivered."""
    return _wh(spark, raw_dir).staged_streets


@_stored("veiculo_conforme")
def stage_vehicles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicle rows with the ten fields the warehouse uses, as delivered."""
    return _wh(spark, raw_dir).staged_vehicles


@_stored("envolvido_conforme")
def stage_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People rows with the fourteen fields the warehouse uses, as delivered."""
    return _wh(spark, raw_dir).staged_people


@_stored("quarentena")
def quarantine_raw_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report rows set aside because their speed limit or coordinates are not numbers, with the field."""
    return _wh(spark, raw_dir).quarantine


def timestamp_parse_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unreadable accident-time texts per source file, to report back to the register."""
    return staging.unreadable_times(read_raw(spark, raw_dir, REPORTS_RAW))


# dimensions and facts ----------------------------------------------------------


def _dimension(table: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return _wh(spark, raw_dir).dimension(table)

    job.__name__ = f"dimension_{table}"
    job.__doc__ = f"The {table} dimension built from every staged row of its family."
    return _stored(table)(job)


dim_accident_type = _dimension("tipo_acidente")
dim_weather = _dimension("tempo")
dim_pavement = _dimension("pavimento")
dim_district = _dimension("regional")
dim_ups = _dimension("ups")
dim_neighbourhood = _dimension("bairro")
dim_street = _dimension("logradouro")
dim_vehicle_category = _dimension("categoria_veiculo")
dim_vehicle_kind = _dimension("especie_veiculo")
dim_vehicle_situation = _dimension("situacao_veiculo")
dim_rescue_type = _dimension("tipo_socorro")
dim_severity = _dimension("severidade_envolvido")
dim_licence_class = _dimension("categoria_habilitacao")


@_stored("boletins")
def load_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The boletins fact: one row per report id, conflicting versions resolved by a fixed order."""
    return _wh(spark, raw_dir).boletins


@_stored("boletim_logradouros")
def load_report_streets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The boletim_logradouros fact: one row per street mention of a loaded report."""
    return _wh(spark, raw_dir).boletim_logradouros


@_stored("veiculos")
def load_vehicles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The veiculos fact: one row per vehicle of a loaded report."""
    return _wh(spark, raw_dir).veiculos


@_stored("envolvidos")
def load_people(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The envolvidos fact: one row per person of a loaded report."""
    return _wh(spark, raw_dir).envolvidos


def warehouse_rebuild(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh of the 17 tables into ``root`` (a fresh folder under the checkpoint folder by default)."""
    return rebuild_warehouse(spark, RawFamilies.read(spark, raw_dir), root or scratch_path(spark, "warehouse"))


def warehouse_integrity_audit(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """The 33 key and reference checks over freshly written tables; raises on any violation.

    The tables are stored first, so that the checks scan keys instead of building every table again.
    """
    root = root or scratch_path(spark, "audited")
    return audit(spark, write_warehouse(spark, RawFamilies.read(spark, raw_dir), root, new_version()).tables())


# analyses ----------------------------------------------------------------------


def report_casualties(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People involved and deaths per report, the rollup most analyses start from."""
    return _wh(spark, raw_dir).casualties


@_stored("top_streets", export=True)
def top_streets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten street names with most accidents (at least 50), with people, deaths and deaths per 100."""
    wh = _wh(spark, raw_dir)
    return analytics.top_streets(wh.boletim_logradouros, _streets(wh), wh.casualties)


def top_streets_count_once(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The street ranking with a report's people counted once per street name."""
    wh = _wh(spark, raw_dir)
    return analytics.top_streets(wh.boletim_logradouros, _streets(wh), wh.casualties, count_once=True)


def street_accident_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents, people, deaths and lethality for every street name, for maps and dashboards."""
    wh = _wh(spark, raw_dir)
    return analytics.street_accident_totals(wh.boletim_logradouros, _streets(wh), wh.casualties)


def approx_street_accidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated accidents per street name from mergeable sketches, for ranking at very large scale."""
    wh = _wh(spark, raw_dir)
    return analytics.approx_street_accidents(wh.boletim_logradouros, _streets(wh))


@_stored("driver_profile", export=True)
def driver_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver involvements and mean age by sex, for groups above 1,000 involvements."""
    return analytics.driver_profile(_wh(spark, raw_dir).envolvidos)


def driver_profile_exact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The driver profile counting distinct (report, person) pairs."""
    return analytics.driver_profile(_wh(spark, raw_dir).envolvidos, exact_key=True)


def driver_sex_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each sex's percentage of the driver profile's involvements (the pie chart's data)."""
    return analytics.driver_sex_share(analytics.driver_profile(_wh(spark, raw_dir).envolvidos))


@_stored("hourly_lethality", export=True)
def hourly_lethality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People, deaths and deaths per 1,000 people by hour of day of the accident."""
    wh = _wh(spark, raw_dir)
    return analytics.hourly_lethality(wh.boletins, wh.casualties)


def neighbourhood_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten neighbourhoods with most accidents, with people, deaths and deaths per 100."""
    wh = _wh(spark, raw_dir)
    return analytics.neighbourhood_ranking(
        wh.boletim_logradouros, _streets(wh), wh.dimension("bairro"), wh.casualties
    )


def top_intersections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty street pairs most often mentioned together in one report, a proxy for crossings."""
    wh = _wh(spark, raw_dir)
    return analytics.top_intersections(wh.boletim_logradouros, _streets(wh), wh.casualties)


def pedestrian_fatal_streets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten street names where most pedestrians died."""
    wh = _wh(spark, raw_dir)
    return analytics.pedestrian_fatal_streets(wh.boletim_logradouros, _streets(wh), wh.envolvidos)


def fatal_accident_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every fatal accident with its time, deaths, people and street names, for case review."""
    wh = _wh(spark, raw_dir)
    return analytics.fatal_accident_list(wh.boletins, wh.boletim_logradouros, _streets(wh), wh.casualties)


# breakdowns --------------------------------------------------------------------


def _lethality_by(key: str, dimension: str | None = None, description: str | None = None):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        wh = _wh(spark, raw_dir)
        dim = wh.dimension(dimension) if dimension else None
        return breakdowns.lethality_by(wh.boletins, wh.casualties, key, dim, description)

    job.__name__ = f"lethality_by_{key}"
    job.__doc__ = f"Accidents, people, deaths and deaths per 1,000 people by {key}."
    return job


lethality_by_district = _lethality_by("cod_regional", "regional", "desc_regional")
lethality_by_weather = _lethality_by("cod_tempo", "tempo", "desc_tempo")
lethality_by_pavement = _lethality_by("cod_pavimento", "pavimento", "desc_pavimento")
lethality_by_accident_type = _lethality_by("tipo_acidente", "tipo_acidente", "desc_tipo_acidente")
lethality_by_speed_limit = _lethality_by("velocidade_permitida")
lethality_by_signposting = _lethality_by("local_sinalizado")


def lethality_by_weekday_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents, people and deaths by ISO weekday and hour, for a weekly heat map."""
    wh = _wh(spark, raw_dir)
    return breakdowns.lethality_by_weekday_hour(wh.boletins, wh.casualties)


def monthly_accident_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly accidents, fatal accidents, people and deaths."""
    wh = _wh(spark, raw_dir)
    return breakdowns.monthly_accident_trend(wh.boletins, wh.casualties)


def district_yearly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly accidents, fatal accidents and deaths per city district."""
    wh = _wh(spark, raw_dir)
    return breakdowns.district_yearly_trend(wh.boletins, wh.casualties)


def report_geo_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents, fatal accidents and deaths per one-kilometre grid cell (hot spots)."""
    wh = _wh(spark, raw_dir)
    return breakdowns.report_geo_grid(wh.boletins, wh.casualties)


def fatality_flag_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reports by their fatality flag against whether their people include a death."""
    wh = _wh(spark, raw_dir)
    return breakdowns.fatality_flag_consistency(wh.boletins, wh.casualties)


def late_report_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many days report rows take to reach the register, per source file."""
    return breakdowns.late_report_audit(_wh(spark, raw_dir).staged_reports)


def road_user_lethality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deaths per 1,000 people for drivers, pedestrians, passengers and others."""
    return breakdowns.road_user_lethality(_wh(spark, raw_dir).envolvidos)


def driver_age_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers and driver deaths per 1,000 by age band and sex."""
    return breakdowns.driver_age_bands(analytics.qualified_drivers(_wh(spark, raw_dir).envolvidos))


def belt_alcohol_lethality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deaths per 1,000 vehicle occupants by recorded seat-belt use and drunkenness."""
    return breakdowns.belt_alcohol_lethality(_wh(spark, raw_dir).envolvidos)


def licence_class_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers and driver deaths per 1,000 by licence class."""
    wh = _wh(spark, raw_dir)
    return breakdowns.licence_class_drivers(wh.envolvidos, wh.dimension("categoria_habilitacao"))


def approx_driver_age_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartiles of driver age by sex."""
    return breakdowns.approx_driver_age_quantiles(analytics.qualified_drivers(_wh(spark, raw_dir).envolvidos))


def vehicle_kind_involvement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicles, accidents and fatal accidents by vehicle kind."""
    wh = _wh(spark, raw_dir)
    return breakdowns.vehicle_involvement(
        wh.veiculos, wh.casualties, "cod_especie", wh.dimension("especie_veiculo"), "desc_especie"
    )


def rescue_type_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vehicles, accidents and fatal accidents by rescue type."""
    wh = _wh(spark, raw_dir)
    return breakdowns.vehicle_involvement(
        wh.veiculos, wh.casualties, "tipo_socorro", wh.dimension("tipo_socorro"), "desc_socorro"
    )


# audits ------------------------------------------------------------------------


def raw_duplicate_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats in each raw family before loading."""
    return audits.raw_duplicate_summary(RawFamilies.read(spark, raw_dir).by_family())


def report_key_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report ids that arrive in more than one version, with the number of versions."""
    return audits.report_key_conflicts(_wh(spark, raw_dir).staged_reports)


def orphan_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child rows (and their report ids) dropped because the report was never loaded."""
    return audits.orphan_rows(_wh(spark, raw_dir))


def description_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Codes whose rows carry several descriptions, with the one each dimension keeps."""
    return audits.description_conflicts(_wh(spark, raw_dir))


def street_name_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Street names that several street codes share, which the street ranking merges."""
    return audits.street_name_variants(_wh(spark, raw_dir).dimension("logradouro"))


def unused_dimension_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dimension codes that no stored fact refers to."""
    return audits.unused_dimension_codes(_wh(spark, raw_dir).tables())


def quarantine_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantined report rows per source file and failing field."""
    return audits.quarantine_summary(_wh(spark, raw_dir).quarantine)


def street_type_lethality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents, people and deaths per 1,000 by street type as stored."""
    wh = _wh(spark, raw_dir)
    return analytics.street_type_lethality(wh.boletim_logradouros, _streets(wh), wh.casualties)


def street_type_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of spellings of one street type, such as AV. and AVE, with their rows and common streets."""
    return audits.street_type_variants(_wh(spark, raw_dir).staged_streets)


# recurrence and combinations -----------------------------------------------------


def vehicle_mix_lethality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deaths per 1,000 people by the set of vehicle kinds in the accident, with or without a pedestrian."""
    wh = _wh(spark, raw_dir)
    return breakdowns.vehicle_mix_lethality(wh.boletins, wh.veiculos, wh.envolvidos, wh.dimension("especie_veiculo"))


def secondary_accidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accidents that follow another on the same street within two hours."""
    wh = _wh(spark, raw_dir)
    return recurrence.secondary_accidents(wh.boletins, wh.boletim_logradouros)


def repeat_location_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Positions where accidents recur within five metres in different years."""
    wh = _wh(spark, raw_dir)
    return recurrence.repeat_location_reports(wh.boletins, read_raw(spark, raw_dir, POSITIONS_RAW), wh.casualties)


# over a stored warehouse ---------------------------------------------------------


def _built(spark: SparkSession, raw_dir: str, root: str | None = None) -> StoredWarehouse:
    root = root or scratch_path(spark, "warehouse")
    rebuild_warehouse(spark, RawFamilies.read(spark, raw_dir), root)
    return StoredWarehouse(spark, root)


@_stored("acidentes")
def accident_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One nested document per accident with its streets, vehicles and people, from a freshly stored warehouse."""
    return documents.accident_documents(_built(spark, raw_dir))


def stored_warehouse_analyses(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Street ranking, driver profile and hourly lethality from one stored warehouse, in a common layout.

    Each result is also exported beside the warehouse's tables.
    """
    wh = _built(spark, raw_dir, root)
    casualties = read_table(spark, write_table(wh.casualties, wh.path("_vitimas")))
    top = analytics.top_streets(wh.boletim_logradouros, wh.dimension("logradouro"), casualties)
    results = {
        "top_streets": top,
        "driver_profile": analytics.driver_profile(wh.envolvidos),
        "hourly_lethality": analytics.hourly_lethality(wh.boletins, casualties),
    }
    stored = {n: read_table(spark, export_result(df.coalesce(1), wh.path(f"_{n}"))) for n, df in results.items()}
    layouts = {
        "top_streets": (
            [F.desc("total_acidentes"), F.asc("nome_logradouro")],
            {
                "grupo": "nome_logradouro",
                "acidentes": "total_acidentes",
                "pessoas": "total_pessoas_envolvidas",
                "obitos": "total_vitimas_fatais",
                "taxa": "taxa_letalidade_pct",
            },
        ),
        "driver_profile": (
            [F.desc("total_condutores_envolvidos"), F.asc("sexo")],
            {"grupo": "sexo", "pessoas": "total_condutores_envolvidos", "idade_media": "idade_media"},
        ),
        "hourly_lethality": (
            [F.asc("hora_dia")],
            {"grupo": "hora_dia", "pessoas": "total_pessoas", "obitos": "obitos", "taxa": "letalidade_por_mil"},
        ),
    }
    return reduce(DataFrame.union, [analytics.ranked(stored[n], n, *layout) for n, layout in layouts.items()])


# earlier states of the register ----------------------------------------------------


@_stored("boletins_versoes")
def report_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each report with the period it was valid, so that earlier figures can be reproduced."""
    return versions.report_version_history(_wh(spark, raw_dir).staged_reports)


def published_figures_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly accidents, people and deaths as they stood at the end of every later month."""
    wh = _wh(spark, raw_dir)
    people = staging.stage(wh.raw.people, STAGED_PEOPLE, lineage=True).rows
    return versions.published_figures_history(wh.staged_reports, people)


def warehouse_release_diff(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Rows that the newest year of deliveries adds to the warehouse, and stored values that it alters.

    Both warehouses are written under ``root``: one from all rows (``nova``), one without the newest year (``anterior``).
    """
    raw, root = RawFamilies.read(spark, raw_dir), root or scratch_path(spark, "releases")
    year = F.year("data_inclusao")
    latest = reduce(DataFrame.union, [df.select(year.alias("ano")) for df in raw.by_family().values()]).agg(F.max("ano")).first()[0]
    older = RawFamilies(*[df.filter(year < latest) for df in raw.by_family().values()])
    for name, rows in (("anterior", older), ("nova", raw)):
        rebuild_warehouse(spark, rows, f"{root}/{name}")
    before, after = StoredWarehouse(spark, f"{root}/anterior"), StoredWarehouse(spark, f"{root}/nova")
    changes = [versions.table_changes(t, before.table(t), after.table(t), primary_key(t)) for t in WAREHOUSE_TABLES]
    return reduce(DataFrame.union, changes)


# places, links and risks ---------------------------------------------------------------


def black_spot_areas(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Areas in which accident positions lie close together, with their accidents and deaths."""
    wh = _wh(spark, raw_dir)
    measured = read_raw(spark, raw_dir, POSITIONS_RAW)
    return black_spots.black_spot_areas(spark, wh.boletins, measured, wh.casualties)


def locate_reports_by_address(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Positions for reports without coordinates, taken from the nearest house number on the same street."""
    wh = _wh(spark, raw_dir)
    return linkage.locate_reports_by_address(wh.boletins, wh.boletim_logradouros)


@_stored("envolvidos_veiculos")
def link_people_to_vehicles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The vehicle each person was in, where the register's notes leave only one."""
    wh = _wh(spark, raw_dir)
    return linkage.link_people_to_vehicles(wh.staged_people, wh.boletins, wh.veiculos, wh.dimension("especie_veiculo"))


def street_death_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Death rate of every street name, drawn towards the city's rate where few people were involved."""
    wh = _wh(spark, raw_dir)
    totals = analytics.street_accident_totals(wh.boletim_logradouros, _streets(wh), wh.casualties, count_once=True)
    return analytics.street_death_risk(read_table(spark, write_table(totals, scratch_path(spark, "street-totals"))))


def fatal_factor_combinations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Circumstances that together are deadlier than any part of the combination."""
    wh = _wh(spark, raw_dir)
    accidents = factors.accident_factors(wh.boletins, wh.veiculos, wh.envolvidos, wh.casualties)
    return factors.fatal_factor_combinations(spark, accidents)
