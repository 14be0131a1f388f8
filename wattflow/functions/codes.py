"""Domain codes: registers, event codes, calendars, reading natures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven tariff registers (cadrans): hp = hph + hpb and hc = hch + hcb.
REGISTERS = ["base", "hp", "hc", "hph", "hch", "hpb", "hcb"]

# Event codes that open a contract tenure, then those that close it.
ENTRY_CODES = ["MES", "PMES", "CFNE"]
EXIT_CODES = ["RES", "CFNS"]

# Distributor calendars and the register family each one fills.
CALENDAR_FAMILIES = {"DI000001": "base", "DI000002": "hp_hc", "DI000003": "4_cadrans"}

# Reading-quality ranks, worst last.
QUALITY_RANK = {"réelle": 0, "estimée": 1, "incalculable": 2}

SITUATION_COLUMNS = [
    "segment_clientele",
    "etat_contractuel",
    "puissance_souscrite_kva",
    "formule_tarifaire_acheminement",
    "type_compteur",
    "num_compteur",
    "categorie",
    "ref_demandeur",
    "id_affaire",
    "niveau_ouverture_services",
    "date_changement_niveau_ouverture_services",
]


def index_columns(prefix: str = "") -> list[str]:
    return [f"{prefix}index_{r}_kwh" for r in REGISTERS]


def energy_columns() -> list[str]:
    return [f"energie_{r}_kwh" for r in REGISTERS]


def is_entry(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return c.isin(*ENTRY_CODES)


def is_exit(code) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return c.isin(*EXIT_CODES)


def register_family(calendar) -> Column:
    c = F.col(calendar) if isinstance(calendar, str) else calendar
    m = F.create_map(*[F.lit(x) for kv in CALENDAR_FAMILIES.items() for x in kv])
    return F.try_element_at(m, c)


def event_reading_nature(code) -> Column:
    """C15 nature: REEL (any case) is 'réel', anything else 'estimé'."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(F.upper(c) == "REEL", F.lit("réel")).otherwise(F.lit("estimé"))


def series_reading_nature(status) -> Column:
    """R64 nature: CORR is 'corrigé', anything else 'réel'."""
    c = F.col(status) if isinstance(status, str) else status
    return F.when(c == "CORR", F.lit("corrigé")).otherwise(F.lit("réel"))


def billed_nature(code) -> Column:
    """R67 nature: R is 'réel', C 'régularisé', anything else 'estimé'."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == "R", F.lit("réel")).when(c == "C", F.lit("régularisé")).otherwise(F.lit("estimé"))


def quality_of_nature(nature) -> Column:
    c = F.col(nature) if isinstance(nature, str) else nature
    return (
        F.when(c.isin("réel", "corrigé"), F.lit("réelle"))
        .when(c == "estimé", F.lit("estimée"))
        .otherwise(F.lit("incalculable"))
    )


def quality_rank(quality) -> Column:
    c = F.col(quality) if isinstance(quality, str) else quality
    return F.when(c == "réelle", 0).when(c == "estimée", 1).otherwise(2)


def quality_of_rank(rank) -> Column:
    c = F.col(rank) if isinstance(rank, str) else rank
    return F.when(c == 0, "réelle").when(c == 1, "estimée").otherwise("incalculable")


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")
