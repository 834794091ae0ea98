"""Declarative description of the accident register and the warehouse built from it.

Four raw record families arrive from the city's register: reports (``boletim``),
street mentions (``logradouro``), vehicles (``veiculo``) and people
(``envolvido``). The load turns them into a snowflake schema of 13 code-to-
description dimensions and 4 fact tables. Everything below is data: column
lists, keys, the tie-break order used when one key arrives with several
versions, and the foreign keys the audit checks. The jobs in ``plans`` read
these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw families as stored next to each other in one folder, one Parquet table each.
REPORTS_RAW = "boletim_raw"
STREETS_RAW = "logradouro_raw"
VEHICLES_RAW = "veiculo_raw"
PEOPLE_RAW = "envolvido_raw"
RAW_FAMILIES = (REPORTS_RAW, STREETS_RAW, VEHICLES_RAW, PEOPLE_RAW)
# Positions measured at the accident site; stored beside the families, not part of the warehouse.
POSITIONS_RAW = "posicao_raw"

# Column layouts of the raw tables as the register delivers them.
RAW_SCHEMAS = {
    REPORTS_RAW: (
        "numero_boletim string, data_hora_boletim string, tipo_acidente string, desc_tipo_acidente string, "
        "cod_tempo int, desc_tempo string, cod_pavimento int, desc_pavimento string, cod_regional int, "
        "desc_regional string, local_sinalizado string, velocidade_permitida string, coordenada_x string, "
        "coordenada_y string, indicador_fatalidade string, valor_ups int, desc_ups string, "
        "data_inclusao timestamp_ntz, arquivo string"
    ),
    STREETS_RAW: (
        "numero_boletim string, seq_logradouros int, num_logradouro bigint, tipo_logradouro string, "
        "nome_logradouro string, numero_bairro int, nome_bairro string, numero_imovel string, "
        "data_inclusao timestamp_ntz, arquivo string"
    ),
    VEHICLES_RAW: (
        "numero_boletim string, seq_veic int, cod_categ int, desc_categ string, cod_especie int, "
        "desc_especie string, cod_situacao int, desc_situacao string, tipo_socorro int, desc_socorro string, "
        "data_inclusao timestamp_ntz, arquivo string"
    ),
    PEOPLE_RAW: (
        "numero_boletim string, num_envolvido int, condutor string, cod_severidade int, desc_severidade string, "
        "sexo string, cinto_seguranca string, embriaguez string, idade int, categoria_habilitacao string, "
        "desc_habilitacao string, especie_veiculo string, pedestre string, passageiro string, "
        "data_inclusao timestamp_ntz, arquivo string"
    ),
    POSITIONS_RAW: (
        "numero_boletim string, coordenada_x string, coordenada_y string, data_inclusao timestamp_ntz, arquivo string"
    ),
}

# Injury severity code that means the person died.
FATAL_SEVERITY = 2
# Flag value for "yes" in the register's S/N columns.
YES = "S"


@dataclass(frozen=True)
class StagedLayout:
    """Columns a staging step keeps from one raw family, with their SQL types.

    Staging converts any column that arrives as text but is declared
    numeric or temporal, and sets aside rows whose numbers do not convert.
    ``lineage`` columns (when and from which file a row entered the register)
    travel along when a load needs them.
    """

    family: str
    columns: tuple[tuple[str, str], ...]
    lineage: tuple[str, ...] = ("data_inclusao", "arquivo")

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


STAGED_REPORTS = StagedLayout(
    family=REPORTS_RAW,
    columns=(
        ("numero_boletim", "string"),
        ("data_hora_boletim", "timestamp_ntz"),
        ("tipo_acidente", "string"),
        ("desc_tipo_acidente", "string"),
        ("cod_tempo", "int"),
        ("desc_tempo", "string"),
        ("cod_pavimento", "int"),
        ("desc_pavimento", "string"),
        ("cod_regional", "int"),
        ("desc_regional", "string"),
        ("local_sinalizado", "string"),
        ("velocidade_permitida", "int"),
        ("coordenada_x", "decimal(12,2)"),
        ("coordenada_y", "decimal(12,2)"),
        ("indicador_fatalidade", "string"),
        ("valor_ups", "int"),
        ("desc_ups", "string"),
    ),
)

STAGED_STREETS = StagedLayout(
    family=STREETS_RAW,
    columns=(
        ("numero_boletim", "string"),
        ("seq_logradouros", "int"),
        ("num_logradouro", "bigint"),
        ("tipo_logradouro", "string"),
        ("numero_imovel", "string"),
        ("nome_logradouro", "string"),
        ("numero_bairro", "int"),
        ("nome_bairro", "string"),
    ),
)

STAGED_VEHICLES = StagedLayout(
    family=VEHICLES_RAW,
    columns=(
        ("numero_boletim", "string"),
        ("seq_veic", "int"),
        ("cod_categ", "int"),
        ("desc_categ", "string"),
        ("cod_especie", "int"),
        ("desc_especie", "string"),
        ("cod_situacao", "int"),
        ("desc_situacao", "string"),
        ("tipo_socorro", "int"),
        ("desc_socorro", "string"),
    ),
)

STAGED_PEOPLE = StagedLayout(
    family=PEOPLE_RAW,
    columns=(
        ("numero_boletim", "string"),
        ("num_envolvido", "int"),
        ("condutor", "string"),
        ("cod_severidade", "int"),
        ("desc_severidade", "string"),
        ("sexo", "string"),
        ("cinto_seguranca", "string"),
        ("embriaguez", "string"),
        ("idade", "int"),
        ("categoria_habilitacao", "string"),
        ("desc_habilitacao", "string"),
        ("especie_veiculo", "string"),
        ("pedestre", "string"),
        ("passageiro", "string"),
    ),
)

STAGED_LAYOUTS = {
    REPORTS_RAW: STAGED_REPORTS,
    STREETS_RAW: STAGED_STREETS,
    VEHICLES_RAW: STAGED_VEHICLES,
    PEOPLE_RAW: STAGED_PEOPLE,
}


@dataclass(frozen=True)
class DimensionSpec:
    """A code-to-description table built from every staged row of one family.

    ``attributes`` maps each stored attribute to the staged column it is
    maximised from; each attribute is maximised independently.
    """

    table: str
    family: str
    code: str
    attributes: tuple[tuple[str, str], ...]

    @property
    def description(self) -> str:
        """The stored column shown as the code's description."""
        return self.attributes[0][0]


DIMENSIONS = (
    DimensionSpec("tipo_acidente", REPORTS_RAW, "tipo_acidente", (("desc_tipo_acidente", "desc_tipo_acidente"),)),
    DimensionSpec("tempo", REPORTS_RAW, "cod_tempo", (("desc_tempo", "desc_tempo"),)),
    DimensionSpec("pavimento", REPORTS_RAW, "cod_pavimento", (("desc_pavimento", "desc_pavimento"),)),
    DimensionSpec("regional", REPORTS_RAW, "cod_regional", (("desc_regional", "desc_regional"),)),
    DimensionSpec("ups", REPORTS_RAW, "valor_ups", (("desc_ups", "desc_ups"),)),
    DimensionSpec("bairro", STREETS_RAW, "numero_bairro", (("nome_bairro", "nome_bairro"),)),
    DimensionSpec(
        "logradouro",
        STREETS_RAW,
        "num_logradouro",
        (
            ("nome_logradouro", "nome_logradouro"),
            ("tipo_logradouro", "tipo_logradouro"),
            ("numero_bairro", "numero_bairro"),
        ),
    ),
    DimensionSpec("categoria_veiculo", VEHICLES_RAW, "cod_categ", (("desc_categ", "desc_categ"),)),
    DimensionSpec("especie_veiculo", VEHICLES_RAW, "cod_especie", (("desc_especie", "desc_especie"),)),
    DimensionSpec("situacao_veiculo", VEHICLES_RAW, "cod_situacao", (("desc_situacao", "desc_situacao"),)),
    DimensionSpec("tipo_socorro", VEHICLES_RAW, "tipo_socorro", (("desc_socorro", "desc_socorro"),)),
    DimensionSpec("severidade_envolvido", PEOPLE_RAW, "cod_severidade", (("desc_severidade", "desc_severidade"),)),
    DimensionSpec(
        "categoria_habilitacao",
        PEOPLE_RAW,
        "categoria_habilitacao",
        (("descricao_habilitacao", "desc_habilitacao"),),
    ),
)
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}


@dataclass(frozen=True)
class FactSpec:
    """A fact table: its key, its stored columns and the tie-break order.

    When several staged rows share a key, the kept row is the first one when
    ordered by ``order`` ascending with nulls last (text by UTF-8 bytes).
    Child facts only keep rows whose report was loaded.
    """

    table: str
    family: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    order: tuple[str, ...]
    child_of_reports: bool = True


REPORTS_FACT = FactSpec(
    table="boletins",
    family=REPORTS_RAW,
    key=("numero_boletim",),
    columns=(
        "numero_boletim",
        "data_hora_boletim",
        "local_sinalizado",
        "velocidade_permitida",
        "coordenada_x",
        "coordenada_y",
        "indicador_fatalidade",
        "tipo_acidente",
        "cod_tempo",
        "cod_pavimento",
        "cod_regional",
        "valor_ups",
    ),
    order=(
        "data_hora_boletim",
        "local_sinalizado",
        "velocidade_permitida",
        "coordenada_x",
        "coordenada_y",
        "indicador_fatalidade",
        "tipo_acidente",
        "cod_tempo",
        "cod_pavimento",
        "cod_regional",
        "valor_ups",
    ),
    child_of_reports=False,
)

REPORT_STREETS_FACT = FactSpec(
    table="boletim_logradouros",
    family=STREETS_RAW,
    key=("numero_boletim", "seq_logradouros"),
    columns=("numero_boletim", "seq_logradouros", "numero_imovel", "num_logradouro"),
    order=("numero_imovel", "num_logradouro"),
)

VEHICLES_FACT = FactSpec(
    table="veiculos",
    family=VEHICLES_RAW,
    key=("numero_boletim", "seq_veic"),
    columns=("numero_boletim", "seq_veic", "cod_categ", "cod_especie", "cod_situacao", "tipo_socorro"),
    order=("cod_categ", "cod_especie", "cod_situacao", "tipo_socorro"),
)

PEOPLE_FACT = FactSpec(
    table="envolvidos",
    family=PEOPLE_RAW,
    key=("numero_boletim", "num_envolvido"),
    columns=(
        "numero_boletim",
        "num_envolvido",
        "condutor",
        "sexo",
        "cinto_seguranca",
        "embriaguez",
        "idade",
        "pedestre",
        "passageiro",
        "cod_severidade",
        "categoria_habilitacao",
    ),
    order=(
        "condutor",
        "sexo",
        "cinto_seguranca",
        "embriaguez",
        "idade",
        "pedestre",
        "passageiro",
        "cod_severidade",
        "categoria_habilitacao",
    ),
)

FACTS = (REPORTS_FACT, REPORT_STREETS_FACT, VEHICLES_FACT, PEOPLE_FACT)
FACT_BY_TABLE = {f.table: f for f in FACTS}
CHILD_FACTS = tuple(f for f in FACTS if f.child_of_reports)

# All 17 stored tables, dimensions first, in load order.
WAREHOUSE_TABLES = tuple(d.table for d in DIMENSIONS) + tuple(f.table for f in FACTS)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str

    @property
    def check_name(self) -> str:
        return f"fk:{self.column}"


FOREIGN_KEYS = (
    ForeignKey("boletins", "tipo_acidente", "tipo_acidente", "tipo_acidente"),
    ForeignKey("boletins", "cod_tempo", "tempo", "cod_tempo"),
    ForeignKey("boletins", "cod_pavimento", "pavimento", "cod_pavimento"),
    ForeignKey("boletins", "cod_regional", "regional", "cod_regional"),
    ForeignKey("boletins", "valor_ups", "ups", "valor_ups"),
    ForeignKey("logradouro", "numero_bairro", "bairro", "numero_bairro"),
    ForeignKey("boletim_logradouros", "numero_boletim", "boletins", "numero_boletim"),
    ForeignKey("boletim_logradouros", "num_logradouro", "logradouro", "num_logradouro"),
    ForeignKey("veiculos", "numero_boletim", "boletins", "numero_boletim"),
    ForeignKey("veiculos", "cod_categ", "categoria_veiculo", "cod_categ"),
    ForeignKey("veiculos", "cod_especie", "especie_veiculo", "cod_especie"),
    ForeignKey("veiculos", "cod_situacao", "situacao_veiculo", "cod_situacao"),
    ForeignKey("veiculos", "tipo_socorro", "tipo_socorro", "tipo_socorro"),
    ForeignKey("envolvidos", "numero_boletim", "boletins", "numero_boletim"),
    ForeignKey("envolvidos", "cod_severidade", "severidade_envolvido", "cod_severidade"),
    ForeignKey("envolvidos", "categoria_habilitacao", "categoria_habilitacao", "categoria_habilitacao"),
)


def primary_key(table: str) -> tuple[str, ...]:
    """Key columns of one of the 17 warehouse tables."""
    if table in FACT_BY_TABLE:
        return FACT_BY_TABLE[table].key
    return (DIMENSION_BY_TABLE[table].code,)


@dataclass(frozen=True)
class CsvLayout:
    """Positional layout of a legacy CSV export: field names by position.

    ``None`` marks a field that is read and discarded.
    """

    family: str
    fields: tuple[str | None, ...] = field(default_factory=tuple)

    @property
    def width(self) -> int:
        return len(self.fields)


# Field positions of the register's legacy CSV exports (si-bol, si-log, si-veic, si-env).
CSV_LAYOUTS = {
    REPORTS_RAW: CsvLayout(
        REPORTS_RAW,
        (
            "numero_boletim", "data_hora_boletim", None, "tipo_acidente", "desc_tipo_acidente",
            "cod_tempo", "desc_tempo", "cod_pavimento", "desc_pavimento", "cod_regional",
            "desc_regional", None, "local_sinalizado", "velocidade_permitida", "coordenada_x",
            "coordenada_y", None, "indicador_fatalidade", "valor_ups", "desc_ups",
            None, None, None, None,
        ),
    ),
    STREETS_RAW: CsvLayout(
        STREETS_RAW,
        (
            "numero_boletim", None, None, None, "seq_logradouros", "num_logradouro",
            "tipo_logradouro", "nome_logradouro", None, None, "numero_bairro", "nome_bairro",
            None, None, "numero_imovel", None,
        ),
    ),
    VEHICLES_RAW: CsvLayout(
        VEHICLES_RAW,
        (
            "numero_boletim", None, "seq_veic", "cod_categ", "desc_categ", "cod_especie",
            "desc_especie", "cod_situacao", "desc_situacao", "tipo_socorro", "desc_socorro",
        ),
    ),
    PEOPLE_RAW: CsvLayout(
        PEOPLE_RAW,
        (
            "numero_boletim", None, "num_envolvido", "condutor", "cod_severidade",
            "desc_severidade", "sexo", "cinto_seguranca", "embriaguez", "idade", None,
            "categoria_habilitacao", "desc_habilitacao", None, None, "especie_veiculo",
            "pedestre", "passageiro",
        ),
    ),
}
