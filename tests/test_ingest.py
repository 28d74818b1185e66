"""From made-up downloads of another city, drawn in another plane, to enriched trips."""

import pyarrow.parquet as pq
import pytest

from curbflow import cli
from curbflow.functions.projections import LambertConic
from curbflow.plans import enrichment, geography, ingest, maps
from curbflow.sources import schemas
from tests.support import parse_ts, collect_rows, write_rows, make_yellow_trip

DOWNLOADS = {
    "zone_lookup": '"LocationID","Borough","Zone","service_zone"\r\n1,"North","Quay",N/A\r\n',
    "zones": (
        "OBJECTID,the_geom,zone,LocationID,borough\n"
        '1,"MULTIPOLYGON (((-500 -500, 500 -500, 500 500, -500 500, -500 -500)))",Quay,1,North\n'
    ),
    "school": "the_geom\nPOINT (10 10)\n",
    "poi": 'the_geom,NAME,KIND\nPOINT (10.001 50),"Pier\n9",4\nPOINT (10.005 50),Far,4\n,None,\n',
    "university": "NAME,the_geom\n",
    "weather": "lat,lon\n50,10\n\ntime,temperature_2m (C),rain (mm)\n2021-07-07T12:00,21.5,0.7\n",
}


def test_import_downloads_creates_input_tables(spark, tmp_path):
    for name, text in DOWNLOADS.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    counts = dict(
        collect_rows(ingest.import_downloads(spark, str(tmp_path), str(tmp_path)))
    )
    assert counts == {
        "zone_lookup": 1,
        "zone_shapes": 1,
        "places": 4,
        "weather_hours": 1,
    }

    conformed_dir = str(tmp_path / "conformed")
    assert pq.read_table(schemas.ZONE_LOOKUP.path(conformed_dir)).to_pylist() == [
        {
            "locationid": 1,
            "borough": "North",
            "zone_name": "Quay",
            "service_zone": "N/A",
        }
    ]

    feet_projection_arg = "--plane=49,51,50,10,0,0,0.3048"
    cli.main(
        [
            "build_zone_profile",
            "--data-dir",
            conformed_dir,
            "--output-dir",
            str(tmp_path),
            feet_projection_arg,
        ]
    )
    write_rows(conformed_dir, schemas.YELLOW_TRIPS, [make_yellow_trip()])
    enriched_df = enrichment.enrich_yellow_trips(
        spark, conformed_dir, profile_csv=f"{tmp_path}/zone_profile"
    )
    columns = [
        "zone_name_pickup",
        "number_of_schools_pickup",
        "number_of_pois_pickup",
        "rain",
    ]
    assert collect_rows(enriched_df.select(columns)) == [("Quay", 1, 1, 0.7)]


def test_exports_correlations_and_maps_support_custom_projection(spark, data_dir):
    projection = LambertConic(49, 51, 50, 10)
    square_wkt = "POLYGON (({0} -500, {1} -500, {1} 500, {0} 500, {0} -500))"
    shapes = [
        {
            "objectid": zone_id,
            "locationid": zone_id,
            "shape_wkt": square_wkt.format(min_x, min_x + 1000),
        }
        for zone_id, min_x in ((1, -500), (2, 5000))
    ]
    write_rows(data_dir, schemas.ZONE_SHAPES, shapes)
    write_rows(
        data_dir, schemas.PLACES, [{"layer": "poi", "the_geom": "POINT (10.001 50)"}]
    )
    write_rows(data_dir, schemas.YELLOW_TRIPS, [make_yellow_trip()])

    assert (
        enrichment.export_enriched_csv(spark, data_dir, plane=projection)
        .first()
        .pickup_pois
        == 1
    )
    correlations_df = geography.places_demand_correlation(
        spark, data_dir, projection
    ).dropna()
    assert collect_rows(correlations_df) == [("yellow", "poi", 2, 1.0, -1.0)]
    origin = pytest.approx((1_113_195, 6_446_276), abs=1)
    zones_df = maps.zone_demand_map(spark, data_dir, projection).filter(
        "locationid = 1"
    )
    routes_df = maps.popular_route_lines(spark, data_dir, plane=projection)
    assert collect_rows(zones_df.select("x", "y")) == [origin]
    assert collect_rows(routes_df.select("x_pickup", "y_pickup")) == [origin]


def test_import_csv_infers_schema_from_all_files(spark, tmp_path):
    header = "id,`a.b`,huge,when,code,day,blank\r\n"
    (tmp_path / "1.csv").write_text(
        f'{header}+1,2,1,2021-03-14 02:30:00,1d,2021-01-01,""\r\n'
    )
    (tmp_path / "2.csv").write_text(
        f'{header}-7,.5e1,{2**63},,"N/A, ø ",,\r\n', "utf-8"
    )
    dst_gap_ts = parse_ts("2021-03-14 02:30")
    assert collect_rows(
        ingest.import_csv(spark, str(tmp_path)).drop("column_no", "total_rows")
    ) == [
        ("id", "integer", 0, -7, 1, None, None, None),
        ("`a.b`", "decimal", 0, 2, 5, None, None, None),
        ("huge", "decimal", 0, 1, 2**63, None, None, None),
        ("when", "timestamp", 1, None, None, dst_gap_ts, dst_gap_ts, None),
        ("code", "text", 0, None, None, None, None, 9),
        ("day", "text", 1, None, None, None, None, 10),
        ("blank", "empty", 2, None, None, None, None, None),
    ]
