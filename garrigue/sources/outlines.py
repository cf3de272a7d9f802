"""Parse department boundaries from saved GeoJSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

_GEOJSON_SCHEMA = "features array<struct<properties struct<code string, nom string>, geometry string>>"
_RINGS_SCHEMA = "array<array<array<double>>>"


def parse_department_boundaries(web_files: DataFrame) -> DataFrame:
    """Return one row per GeoJSON feature, with ``polygons`` always in MultiPolygon form."""
    features = web_files.where("file_kind = 'geojson'").selectExpr(
        "file_name",
        f"posexplode(from_json(file_text, '{_GEOJSON_SCHEMA}').features) AS (feature_no, it)",
    )
    geometry_type_expr = "get_json_object(it.geometry, '$.type')"
    multipolygon_expr = (
        f"from_json(it.geometry, 'coordinates array<{_RINGS_SCHEMA}>').coordinates"
    )
    polygon_expr = (
        f"array(from_json(it.geometry, 'coordinates {_RINGS_SCHEMA}').coordinates)"
    )
    return features.selectExpr(
        "file_name",
        "feature_no",
        "it.properties.code",
        "it.properties.nom AS dep_name",
        f"{geometry_type_expr} AS geometry_type",
        "it.geometry AS geometry_json",
        f"if({geometry_type_expr} = 'MultiPolygon', {multipolygon_expr}, {polygon_expr}) AS polygons",
    )
