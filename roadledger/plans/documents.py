"""One nested document per accident, for search, case review and exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.model import DIMENSION_BY_TABLE
from roadledger.plans.warehouse import StoredWarehouse, Warehouse


def _described(rows: DataFrame, wh: Warehouse | StoredWarehouse, *tables: str) -> DataFrame:
    """``rows`` with what each dimension stores for their codes; null for a missing or unknown code."""
    for table in tables:
        rows = rows.join(wh.dimension(table), DIMENSION_BY_TABLE[table].code, "left")
    return rows


def _listed(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Per report its rows as one list, ordered by the first of ``fields``."""
    return rows.groupBy("numero_boletim").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def accident_documents(wh: Warehouse | StoredWarehouse) -> DataFrame:
    """Every report with its descriptions and its streets, vehicles and people as lists.

    A report without streets, vehicles or people has an empty list there.
    """
    documents = _described(wh.boletins, wh, "tipo_acidente", "tempo", "pavimento", "regional", "ups")
    lists = {
        "ruas": _listed(
            _described(wh.boletim_logradouros, wh, "logradouro", "bairro"),
            "ruas",
            "seq_logradouros",
            "tipo_logradouro",
            "nome_logradouro",
            "numero_imovel",
            "nome_bairro",
        ),
        "veiculos": _listed(
            _described(
                wh.veiculos, wh, "categoria_veiculo", "especie_veiculo", "situacao_veiculo", "tipo_socorro"
            ),
            "veiculos",
            "seq_veic",
            "desc_categ",
            "desc_especie",
            "desc_situacao",
            "desc_socorro",
        ),
        "envolvidos": _listed(
            _described(wh.envolvidos, wh, "severidade_envolvido", "categoria_habilitacao"),
            "envolvidos",
            "num_envolvido",
            "condutor",
            "pedestre",
            "passageiro",
            "sexo",
            "idade",
            "desc_severidade",
            "descricao_habilitacao",
        ),
    }
    for rows in lists.values():
        documents = documents.join(rows, "numero_boletim", "left")
    return documents.select(
        "numero_boletim",
        "data_hora_boletim",
        "desc_tipo_acidente",
        "desc_tempo",
        "desc_pavimento",
        "desc_regional",
        "desc_ups",
        *[F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name) for name, rows in lists.items()],
    )
