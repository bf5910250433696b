"""The common building data model and the field mappings from each source into it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from meterloom.jobs.readings import TARIFF_PERIODS


@dataclass(frozen=True)
class EntityMapping:
    """Mapping from one collection's records to entities in the common model.

    ``id_fields`` identify the entity within ``id_scheme``, unless the envelope specifies row keys.
    If neither is set, a record is identified by a hash of its content. Records with a
    ``time_field`` are measurements. ``attributes`` maps source field names to model attributes.
    """

    entity_type: str
    id_scheme: str
    id_fields: Sequence[str]
    attributes: Mapping[str, str]
    time_field: str | None = None


_USAGE_FIELDS = {"espai": "name", "tipus_us": "use", "us_previst": "planned_use"}
_CONSUMPTION_FIELDS = {"kwh": "energy_kwh", "obtain_method": "obtain_method"}
_PLATFORM_SUPPLY_FIELDS = {
    "cups": "supply_code",
    "id_centres_consum": "platform_building",
    "tarifa": "tariff",
    "potencia": "power_kw",
}
_SUPPLY_CONSUMPTION_MAPPING = EntityMapping(
    "Supply", "cups", ["cups"], _CONSUMPTION_FIELDS, "timestamp"
)
_DEVICE_CONSUMPTION_MAPPING = EntityMapping(
    "Supply",
    "platform",
    ["device"],
    {**_CONSUMPTION_FIELDS, "v:value": "energy_kwh"},
    "timestamp",
)

# Keyed by "source/collection".
ENTITY_MAPPINGS = {
    "inventory/buildings": EntityMapping(
        "Building",
        "inventory",
        ["num_ens_inventari"],
        {
            **_USAGE_FIELDS,
            "provincia": "province",
            "municipi": "municipality",
            "codi_postal": "postal_code",
            "via": "address",
            "num_via": "street_number",
            "sup_const_total": "floor_area_m2",
            "sup_terreny": "plot_area_m2",
            "ref_cadastral": "land_registry_entries",
        },
    ),
    "measures/eem": EntityMapping(
        "EfficiencyMeasure",
        "upload",
        ["id_"],
        {
            "building_code": "building_code",
            "improvement_type_level1": "category",
            "description": "description",
            "improvement_percentage": "improvement_percent",
            "date_start": "start_date",
            "date_end": "end_date",
            "investment_without_tax": "investment",
            "energy_type": "energy_type",
        },
    ),
    "measures/notes": EntityMapping(
        "Note", "content", [], {"nota": "text", "estat": "status"}
    ),
    "distributor/supplies": EntityMapping(
        "Supply",
        "cups",
        ["cups"],
        {
            "nif": "tax_id",
            "address": "address",
            "postal_code": "postal_code",
            "valid_date_from": "start_date",
            "valid_date_to": "end_date",
        },
    ),
    "distributor/data_1h": _SUPPLY_CONSUMPTION_MAPPING,
    "distributor/data_15m": _SUPPLY_CONSUMPTION_MAPPING,
    "distributor/max_power": EntityMapping(
        "Supply",
        "cups",
        ["cups"],
        {
            f"max_power_period_{period}": f"period_{period}_peak_kw"
            for period in TARIFF_PERIODS
        },
        "timestamp",
    ),
    "platform/entities": EntityMapping(
        "Organization",
        "platform",
        ["id"],
        {"nom": "name", "cif": "tax_id", "actiu": "is_active"},
    ),
    "platform/buildings": EntityMapping(
        "Building",
        "platform",
        ["id"],
        {
            **_USAGE_FIELDS,
            "nom": "name",
            "us": "use",
            "codi": "building_code",
            "adreca": "address",
            "poblacio": "municipality",
            "superficie": "floor_area_m2",
        },
    ),
    "platform/supplies": EntityMapping(
        "Supply",
        "platform",
        ["id"],
        {**_PLATFORM_SUPPLY_FIELDS, "nom": "name", "adreca": "address"},
    ),
    "platform/harmonize": EntityMapping(
        "Supply",
        "platform",
        ["dev_gem_id"],
        {
            **_PLATFORM_SUPPLY_FIELDS,
            "nomsupply": "name",
            "adrecasupply": "address",
            "codi": "building_code",
        },
    ),
    "platform/data_1h": _DEVICE_CONSUMPTION_MAPPING,
    "platform/data_daily": _DEVICE_CONSUMPTION_MAPPING,
    "platform/data_month": _DEVICE_CONSUMPTION_MAPPING,
    "platform/solarpv": EntityMapping(
        "SolarInstallation",
        "platform",
        ["id"],
        {"id_centres_consum": "platform_building", "kwp": "power_kw"},
    ),
    "gateway/point_data": EntityMapping(
        "Point",
        "building",
        ["building", "device"],
        {"v:value": "value", "type": "object_type", "description": "description"},
        "timestamp",
    ),
    "weather/hourly": EntityMapping(
        "WeatherStation",
        "location",
        ["station"],
        {
            "temperature": "temperature_c",
            "humidity": "relative_humidity",
            "wind_speed": "wind_speed",
            "summary": "summary",
        },
        "ts",
    ),
}
