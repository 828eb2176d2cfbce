"""How each inventory layer maps onto the standard asset columns."""

from __future__ import annotations

from dataclasses import dataclass

from luxrank.settings import STREETLIGHT_SOURCE, TRAFFIC_SOURCE


@dataclass(frozen=True)
class LayerSpec:
    """One inventory layer: its id and position columns, tag and attributes.

    ``layer_no`` orders the layers in the registry; ``exclude`` names a text
    column and a phrase whose rows are dropped (service meters).
    """

    source: str
    layer_no: int
    id_column: str
    lat_column: str = "lat_"
    lon_column: str = "long_"
    attributes: tuple[tuple[str, str], ...] = ()
    exclude: tuple[str, str] | None = None

    @property
    def required(self) -> tuple[str, ...]:
        cols = (self.id_column, self.lat_column, self.lon_column)
        return cols + ((self.exclude[0],) if self.exclude else ())


# Street light workbook: FACILITYID is the asset id.
STREETLIGHT_LAYER = LayerSpec(
    source=STREETLIGHT_SOURCE,
    layer_no=1,
    id_column="FACILITYID",
    attributes=(("FIXTUREWAT", "string"), ("LASTUPDATE", "timestamp")),
)

# Traffic roadway light workbook: ASSETID is the asset id; service meters are
# not lights and are left out.
TRAFFIC_LAYER = LayerSpec(
    source=TRAFFIC_SOURCE,
    layer_no=2,
    id_column="ASSETID",
    attributes=(
        ("pole_id", "string"),
        ("Roadway", "string"),
        ("fixture_type", "string"),
        ("power_wattage", "double"),
        ("life_cycle", "string"),
        ("SUBTYPE", "string"),
    ),
    exclude=("SUBTYPE", "service meter"),
)

LAYERS = (STREETLIGHT_LAYER, TRAFFIC_LAYER)

# All attribute columns of the registry, in output order.
ATTRIBUTE_COLUMNS = tuple((name, dtype) for layer in LAYERS for name, dtype in layer.attributes)
