"""Warehouse model definitions and column descriptions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from airtally.sources import catalog
from airtally.sources.table import ManifestMetadata, Table
from airtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A build step materialized as a table. `name` is the name of the query that builds it."""

    name: str
    layer: str
    table_name: str
    description: str
    partition_by: tuple[str, ...] = ()

    def table(self, warehouse: Warehouse) -> Table:
        table_factory = warehouse.served if self.layer == "marts" else warehouse.table
        return table_factory(self.layer, self.table_name, *self.partition_by)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.table(warehouse).read()

    def store(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        inputs: ManifestMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the model's table and catalog entry, including descriptions, and return the stored data.

        `inputs` is the `Workspace.state` that `df` was built from. Pass it to let later jobs reuse the table.
        """
        table = self.table(warehouse)
        annotated_df = df.select(
            *(_with_column_description(field) for field in df.schema)
        )
        stored_df = table.replace(
            annotated_df, {"description": self.description, "inputs": inputs}
        )
        if warehouse.catalog_prefix:
            catalog.register(
                table, f"{warehouse.catalog_prefix}_{self.layer}", self.table_name
            )
        return stored_df

    def built_from(self, warehouse: Warehouse) -> ManifestMetadata | None:
        """Return the `inputs` recorded when the model was last stored."""
        return self.table(warehouse).manifest().notes.get("inputs")


def _with_column_description(field: StructField) -> Column | str:
    metadata = {"comment": COLUMN_DESCRIPTIONS[field.name]}
    return (
        field.name
        if field.metadata == metadata
        else col(field.name).alias(field.name, metadata=metadata)
    )


STAGED = {
    "BRASIL": Model(
        "stage_brasil",
        "staging",
        "brasil",
        "Brazil's two newest audit files, typed, without repeats.",
    ),
    "MEXICO": Model(
        "stage_mexico",
        "staging",
        "mexico",
        "Mexico's two newest audit files, typed, without repeats.",
    ),
}
UNIFIED = Model(
    "unify_spots",
    "intermediate",
    "unified",
    "The staged rows of all markets, with a common medium.",
)
RECONCILED = Model(
    "reconcile_audits",
    "intermediate",
    "reconciled",
    "One row per spot; retracted ones are flagged.",
)
WITH_DAYPARTS = Model(
    "assign_daypart",
    "intermediate",
    "with_dayparts",
    "Reconciled spots with their daypart.",
)
WITH_COSTS = Model(
    "impute_costs",
    "intermediate",
    "with_costs",
    "Spots with an estimated and a final cost.",
)
WITH_CHANNELS = Model(
    "normalize_channels",
    "intermediate",
    "with_channels",
    "Spots with resolved channel names.",
)
WITH_BRANDS = Model(
    "normalize_brands",
    "intermediate",
    "with_brands",
    "Spots with resolved brands; all columns.",
)
MART = Model(
    "build_mart",
    "marts",
    "spots",
    "One row per TV or radio spot in each market's two newest audit files. Filter on is_valid for reporting.",
    partition_by=("fecha_emision",),
)

REPRICED_MART = Model(
    "apply_market_factor",
    "marts",
    "repriced_spots",
    "The mart with billed prices, and with each market's factor on the costs that remain imputed.",
    partition_by=("fecha_emision",),
)

MODELS = (
    *STAGED.values(),
    UNIFIED,
    RECONCILED,
    WITH_DAYPARTS,
    WITH_COSTS,
    WITH_CHANNELS,
    WITH_BRANDS,
    MART,
)

COLUMN_DESCRIPTIONS = {
    "mercado": "Market in which the spot aired: BRASIL or MEXICO.",
    "archivo_fuente": "Audit file that the row comes from, as YYYYMMDD. Not the airing date.",
    "updated_at": "When the row was loaded into the raw table.",
    "pais": "Country as the provider writes it.",
    "fecha_emision": "Local airing date; null if the provider's text is unreadable.",
    "hora_emision": "Local start time as HH:mm:ss; null if the provider's text is unreadable.",
    "medio_raw": "The market's own code for the medium.",
    "medio": "Cable TV, broadcast TV, FM or AM radio; UNMAPPED_<market>_<code> for an unknown code.",
    "canal_raw": "Channel or station as the provider spells it.",
    "canal_normalizado": "Channel name from the dictionary, else the provider's spelling.",
    "grupo_canal": "Owner group from the dictionary; null for a channel without an entry.",
    "localidad": "City in which the airing was observed.",
    "spot_tipo": "Kind of spot.",
    "marca_raw": "Brand as the provider spells it.",
    "marca_comercial": "Commercial name from the dictionary, else the provider's spelling.",
    "producto": "Advertised product line.",
    "version": "The creative: its title or, in Mexico, often its transcript.",
    "sector": "The advertiser's trade.",
    "subsector": "Subdivision of the sector.",
    "duracion_segundos": "Seconds actually aired.",
    "costo_usd_real": "Cost in USD that the provider states; null if unknown, as always in Mexico.",
    "costo_usd_estimado": "Mean real cost of the most similar valid spots; also given where the cost is known.",
    "costo_usd_final": "The real cost, else the estimate. Spend is the sum of this column.",
    "market_factor": "The factor by which the market's imputed costs are corrected.",
    "cost_source": "Where the adjusted cost comes from: real, billed, adjusted or none.",
    "costo_usd_ajustado": "The real cost, else the billed price, else the estimate times the market's factor.",
    "is_valid": "False if the newer audit file dropped the spot although it covers its date.",
    "segmento_horario": "Daypart: Primetime 18:00-01:59, Greytime 02:00-07:59 or Day 08:00-17:59.",
    "red": "Network of the channel. Brazil only.",
    "operador": "Cable operator. Brazil only.",
    "programa": "Programme around the spot; mostly missing. Brazil only.",
    "agencia": "Advertising agency. Brazil only.",
    "es_primera_emision": "Whether the creative aired for the first time. Brazil only.",
    "estacion_canal": "Station code and frequency. Mexico only.",
    "grupo_estacion": "Station group as the provider states it. Mexico only.",
    "grupo_comercial": "Owner as the provider states it. Mexico only.",
    "cobertura": "National or local reach. Mexico only.",
    "categoria": "Product category. Mexico only.",
    "duracion_programada_segundos": "Seconds booked. Mexico only.",
    "segundos_truncados": "Seconds cut off the booked length. Mexico only.",
}
