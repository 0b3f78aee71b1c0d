"""The election data model: columns, offices, regional levels and the election calendar.

Columns keep the Portuguese names published by the electoral court. Every source column is a
string, because leading zeros in the codes are significant.
"""

from collections.abc import Iterable
from enum import IntEnum, StrEnum
from typing import NamedTuple

YEAR = "ano_eleicao"
ROUND = "num_turno"
ELECTORAL_UNIT = "sigla_ue"
OFFICE = "codigo_cargo"
BALLOT_NUMBER = "numero_candidato"
VOTE_COUNT = "qtde_votos"
TOTAL_VOTES = "total_votacao"
STATE = "uf"
RACE_STATE = "sigla_uf"
MUNICIPALITY = "cod_mun_tse"
ZONE = "num_zona"
PARTY = "numero_partido"
COALITION = "sequencial_coligacao"
VOTER_ID = "num_titulo_eleitoral_candidato"
TAXPAYER_ID = "cpf_candidato"
FULL_NAME = "nome_candidato"
BALLOT_NAME = "nome_urna_candidato"
BIRTH_DATE = "data_nascimento"
SEX = "codigo_sexo"
EDUCATION_LEVEL = "cod_grau_instrucao"
OCCUPATION = "codigo_ocupacao"
OUTCOME = "cod_sit_tot_turno"

# A contest is the election for one office in one constituency. A race is one round of a contest.
CONTEST_KEY = (YEAR, ELECTORAL_UNIT, OFFICE)
RACE_KEY = (YEAR, ROUND, ELECTORAL_UNIT, OFFICE)
RACE_BALLOT_KEY = (*RACE_KEY, BALLOT_NUMBER)
SECTION = (MUNICIPALITY, ZONE, "num_secao")
DESCRIPTION_COLUMNS = ("descricao_eleicao", "descricao_cargo")
TIMESTAMP_COLUMNS = ("data_geracao", "hora_geracao")

VOTER_ID_WIDTH = 12
TAXPAYER_ID_WIDTH = 11
FIRST_ROUND = "1"
RUNOFF = "2"
FEMALE = "4"
BLANK_BALLOT = "95"
VOID_BALLOTS = ("96", "97")
ELECTED_OUTCOMES = ("1", "2", "3")
UNKNOWN_BIRTH_DATE = "01/01/1900"

# Columns of the three source tables, in published order, excluding the extraction timestamp.
CANDIDATE_COLUMNS = (
    "ano_eleicao",
    "num_turno",
    "descricao_eleicao",
    "sigla_uf",
    "sigla_ue",
    "descricao_ue",
    "codigo_cargo",
    "descricao_cargo",
    "numero_partido",
    "sigla_partido",
    "nome_candidato",
    "numero_candidato",
    "cpf_candidato",
    "nome_urna_candidato",
    "cod_situacao_candidatura",
    "des_situacao_candidatura",
    "nome_partido",
    "codigo_legenda",
    "sigla_legenda",
    "composicao_legenda",
    "nome_coligacao",
    "codigo_ocupacao",
    "descricao_ocupacao",
    "data_nascimento",
    "num_titulo_eleitoral_candidato",
    "idade_data_eleicao",
    "codigo_sexo",
    "descricao_sexo",
    "cod_grau_instrucao",
    "descricao_grau_instrucao",
    "codigo_estado_civil",
    "descricao_estado_civil",
    "codigo_cor_raca",
    "descricao_cor_raca",
    "codigo_nacionalidade",
    "descricao_nacionalidade",
    "sigla_uf_nascimento",
    "codigo_municipio_nascimento",
    "nome_municipio_nascimento",
    "despesa_max_campanha",
    "cod_sit_tot_turno",
    "desc_sit_tot_turno",
    "email_candidato",
)
COALITION_COLUMNS = (
    "ano_eleicao",
    "num_turno",
    "descricao_eleicao",
    "sigla_uf",
    "sigla_ue",
    "codigo_cargo",
    "descricao_cargo",
    "tipo_legenda",
    "numero_partido",
    "sigla_partido",
    "nome_partido",
    "sigla_coligacao",
    "nome_coligacao",
    "composicao_coligacao",
    "sequencial_coligacao",
)
VOTE_COLUMNS = (
    "ano_eleicao",
    "num_secao",
    "num_zona",
    "codigo_micro",
    "nome_micro",
    "codigo_meso",
    "nome_meso",
    "uf",
    "nome_uf",
    "codigo_macro",
    "nome_macro",
    "cod_mun_tse",
    "cod_mun_ibge",
    "nome_municipio",
    "num_turno",
    "descricao_eleicao",
    "sigla_ue",
    "codigo_cargo",
    "descricao_cargo",
    "numero_candidato",
    "qtde_votos",
)


class Office(StrEnum):
    """The offices that receive votes, by their published codes."""

    PRESIDENT = "1"
    GOVERNOR = "3"
    SENATOR = "5"
    FEDERAL_DEPUTY = "6"
    STATE_DEPUTY = "7"
    DISTRICT_DEPUTY = "8"
    MAYOR = "11"
    COUNCILLOR = "13"


ASSEMBLY_OFFICES = (Office.STATE_DEPUTY, Office.DISTRICT_DEPUTY)
DEPUTY_OFFICES = (Office.FEDERAL_DEPUTY, *ASSEMBLY_OFFICES)
PROPORTIONAL_OFFICES = (*DEPUTY_OFFICES, Office.COUNCILLOR)
MAJORITY_OFFICES = (Office.PRESIDENT, Office.GOVERNOR, Office.SENATOR, Office.MAYOR)

# Election calendar: which offices are elected in which years.
TERM_YEARS = 4
GENERAL_OFFICES = (Office.PRESIDENT, Office.GOVERNOR, Office.SENATOR, *DEPUTY_OFFICES)
GENERAL_YEARS = ("1998", "2002", "2006", "2010", "2014")
MUNICIPAL_OFFICES = (Office.MAYOR, Office.COUNCILLOR)
MUNICIPAL_YEARS = ("2000", "2004", "2008", "2012", "2016")


class ElectionSlice(NamedTuple):
    """One office in one year: the unit in which results are published and loaded."""

    year: str
    office: str


def get_election_years(office: int | str) -> tuple[str, ...]:
    """Return the election years for ``office``. Raise ``ValueError`` for an unknown office."""
    return (
        MUNICIPAL_YEARS if Office(str(office)) in MUNICIPAL_OFFICES else GENERAL_YEARS
    )


def list_election_slices(offices: Iterable[int | str] = Office) -> list[ElectionSlice]:
    """Return every (year, office) slice in the calendar for ``offices``, grouped by office."""
    return [
        ElectionSlice(year, str(office))
        for office in offices
        for year in get_election_years(office)
    ]


class PoliticalLevel(IntEnum):
    """The political entity that votes are aggregated by, with its published code."""

    CANDIDATE = 1
    PARTY = 2
    COALITION = 3


class RegionalLevel(IntEnum):
    """The geographic granularity of vote totals, by published code. There is no level 3."""

    NATION = 0
    MACRO_REGION = 1
    STATE = 2
    MESO_REGION = 4
    MICRO_REGION = 5
    MUNICIPALITY = 6
    MUNICIPALITY_ZONE = 7
    ZONE = 8
    SECTION = 9

    @property
    def geography(self) -> tuple[str, ...]:
        """The geographic columns that identify an area at this level, from coarsest to finest."""
        if self is RegionalLevel.NATION:
            return ()
        parent_level, added_columns = _SUBDIVISIONS[self]
        return (*parent_level.geography, *added_columns)

    @property
    def group_columns(self) -> tuple[str, ...]:
        """The grouping columns that identify a row at this level, in schema order."""
        key_columns = {*RACE_BALLOT_KEY, *DESCRIPTION_COLUMNS, *self.geography}
        return tuple(column for column in VOTE_COLUMNS if column in key_columns)


# Maps each level to its parent level and the columns it adds. A zone can span municipalities,
# so the hierarchy branches below the micro-region.
_SUBDIVISIONS = {
    RegionalLevel.MACRO_REGION: (RegionalLevel.NATION, ("codigo_macro", "nome_macro")),
    RegionalLevel.STATE: (RegionalLevel.MACRO_REGION, ("uf", "nome_uf")),
    RegionalLevel.MESO_REGION: (RegionalLevel.STATE, ("codigo_meso", "nome_meso")),
    RegionalLevel.MICRO_REGION: (
        RegionalLevel.MESO_REGION,
        ("codigo_micro", "nome_micro"),
    ),
    RegionalLevel.MUNICIPALITY: (
        RegionalLevel.MICRO_REGION,
        ("cod_mun_tse", "cod_mun_ibge", "nome_municipio"),
    ),
    RegionalLevel.MUNICIPALITY_ZONE: (RegionalLevel.MUNICIPALITY, ("num_zona",)),
    RegionalLevel.ZONE: (RegionalLevel.MICRO_REGION, ("num_zona",)),
    RegionalLevel.SECTION: (RegionalLevel.MUNICIPALITY_ZONE, ("num_secao",)),
}
