"""Reading the survey tables and writing report files."""

from luxrank.sources.layers import STREETLIGHT_LAYER, TRAFFIC_LAYER, LayerSpec
from luxrank.sources.tables import (
    READING_COLUMNS,
    load_table,
    read_uploads,
    require_columns,
)

__all__ = [
    "READING_COLUMNS",
    "STREETLIGHT_LAYER",
    "TRAFFIC_LAYER",
    "LayerSpec",
    "load_table",
    "read_uploads",
    "require_columns",
]
