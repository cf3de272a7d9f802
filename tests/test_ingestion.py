"""Tests for ingesting irregular files. All inputs, including the malformed ones, are synthetic."""

import csv
import json
import os
import random
from functools import partial
from pathlib import Path

import pytest

from garrigue.plans.collection import (
    commune_codes_scrape,
    station_request_plan,
    weather_files_compile,
)
from garrigue.plans.geocoding import geocoder_supplement_build
from garrigue.plans.register import fire_exports_ingest, register_csv_handover
from garrigue.sources.output import JobOutput
from tests.support import read_report, setting, stored, collect_tuples, write_tables


def save_files(directory, files):
    for mtime_offset, (name, content) in enumerate(files.items()):
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))
    return str(directory)


def test_compiling_weather_files_preserves_all_columns(spark, tmp_path, out_dir):
    lines = ["\N{BOM}POSTE;DATE;RR;QRR", "6001001;20250101;1,5;1", "", "1;2;3;4;5"]
    files = {
        "06/06_L'ILE + 5%_2025.csv": "\r\n".join(lines),
        "13/13_B_2025.csv": 'DATE,POSTE,TX,rr,a.b\n20250102,13001001,"9,5",x,y\n20250103\n',
        "13/13_EMPTY_2025.csv": "",
        "13/13_JUNK_2025.csv": b"\xff\xfe not text",
    }
    input_dir = save_files(tmp_path / "downloads", files)
    result_df = weather_files_compile(spark, None, out_dir, files_dir=input_dir)
    assert collect_tuples(
        result_df, "dep", "line_no", "poste", "date_txt", "rr", "tx"
    ) == [
        ("06", 2, "6001001", "20250101", "1,5", None),
        ("13", 2, "13001001", "20250102", None, "9,5"),
        ("13", 3, None, "20250103", None, None),
    ]
    job_output = JobOutput(spark, out_dir, "weather_files_compile")
    skipped_files = collect_tuples(
        job_output.table("skipped_files").read(), "file_name", "reason"
    )
    assert skipped_files == [
        ("13/13_EMPTY_2025.csv", "empty"),
        ("13/13_JUNK_2025.csv", "no_header"),
    ]
    (csv_path,) = Path(job_output.csv("compiled").folders()[0]).glob("dep=06/*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    populated_fields = {"POSTE": "6001001", "DATE": "20250101", "RR": "1,5", "QRR": "1"}
    assert row == {**populated_fields, "TX": "", "rr_": "", "a.b": ""}


def test_oversized_header_is_reported_without_affecting_other_files(
    spark, tmp_path, out_dir
):
    cr_only_text = "\r".join(
        ["POSTE;DATE;RR", *(f"{n};{n}x;{n}y" for n in range(5200))]
    )
    extra_columns = [f"C{n}" for n in range(1500)]
    files = {
        "06/good.csv": "POSTE;DATE;RR;VERSION\n1;2;3;4\n",
        "13/runaway.csv": cr_only_text,
        "13/wide.csv": ";".join(["POSTE", "DATE", *extra_columns, "TX"])
        + f"\n5;6{';' * 1500}last;7",
    }
    input_dir = save_files(tmp_path / "downloads", files)
    result_df = weather_files_compile(spark, None, out_dir, files_dir=input_dir)
    assert collect_tuples(result_df, "poste", "rr", "tx") == [
        ("1", "3", None),
        ("5", None, "7"),
    ]
    read_output = partial(stored, spark, out_dir, "weather_files_compile")
    compiled_rows = collect_tuples(read_output("compiled"), "dep", "POSTE", "VERSION")
    assert compiled_rows == [("06", "1", "4"), ("13", "5", None)]
    assert collect_tuples(read_output("oversized_files"), "file_name") == [
        ("13/runaway.csv",),
        ("13/wide.csv",),
    ]
    surplus_fields = collect_tuples(
        read_output("surplus_fields").where("line_no > 1"), "name", "value"
    )
    assert surplus_fields == [("C1499", "last"), ("TX", "7")]
    assert (
        read_output("surplus_fields").where("file_id = 2").count()
        == cr_only_text.count(";") - 1
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, out_dir):
    lines = ["POSTE;DATE", *(f"{n};é" if n % 9 else "" for n in range(2, 5000))]
    input_dir = save_files(
        tmp_path / "downloads", {"13/a.csv": "\r\n".join(lines), "13/b.csv": "\n"}
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 3000):
        compiled_df = weather_files_compile(spark, None, out_dir, input_dir)
    rows = collect_tuples(compiled_df, "line_no", "poste", "date_txt")
    assert rows == [(n, str(n), "é") for n in range(2, 5000) if n % 9]


def test_compile_warns_when_no_file_is_readable(spark, tmp_path, out_dir, caplog):
    input_dir = save_files(tmp_path / "downloads", {"13/a.csv": "try again later"})
    assert weather_files_compile(spark, None, out_dir, files_dir=input_dir).isEmpty()
    assert "None of the 1 weather files is readable" in caplog.text


def test_export_ingestion_skips_preambles(spark, tmp_path, out_dir):
    files = {
        "z_old.csv": 'Title\n\n"unclosed;\nNuméro;Nature\n7;"a;b"\n8;x;too;long\n',
        "a_new.csv": "\n" * 6 + "Année;Numéro;Surface (m2)\n2025;n/a;1 200\n",
    }
    input_dir = save_files(tmp_path / "exports", files)
    result_df = fire_exports_ingest(
        spark, None, out_dir, input_dir, skip_lines={"a_new.csv": 6}
    )
    columns = "export_id", "line_no", "numero", "annee", "surface_m2", "nature"
    assert collect_tuples(result_df, *columns) == [
        (1, 5, 7, None, None, "a;b"),
        (2, 8, None, 2025, None, None),
    ]
    quarantine = JobOutput(spark, out_dir, "fire_exports_ingest").table("quarantine")
    assert collect_tuples(quarantine.read()) == [(1, 6, "8;x;too;long")]


def test_commune_codes_are_parsed_from_html_structure(spark, tmp_path, out_dir):
    rows = [
        "<tr><th>heading</th></tr>",
        "<TR><TD title='a>b'><P><b>20000</b> x</P></TD><td>&#x41;j&apos;&nbsp;<br>y</td>"
        "<td><p></p><img src=x><p>&#8195;20004</p></td></TR>",
        "<tr><td>too</td><td>short</td></tr>",
        "<tr><td>20100</td><td> <b>late</b></td><td><div><p>nested</p></div></td><td>4</td></tr>",
        "<tr><td>no<pre>no</pre><p>1 < 2</p></td><td><!-- <td> -->&amp;lt;</td>"
        "<td><p> <i>x</i></p></td></tr>",
    ]
    empty_table = "<table></table>"
    page = f"<!-- {empty_table} -->{empty_table}{empty_table}<Table id=3>{''.join(rows)}</table>"
    pages = [
        {"file_name": name, "file_kind": "html", "file_text": text}
        for name, text in (("list", page), ("other", empty_table))
    ]
    write_tables(tmp_path, web_files=pages)
    commune_codes_scrape(spark, tmp_path, out_dir)
    assert collect_tuples(commune_codes_scrape(spark, tmp_path, out_dir)) == [
        ("list", 2, "20000", "Aj'", "20004"),
        (
            "list",
            4,
            "Pas de code postal",
            "Pas de nom de la commune",
            "Pas de code INSEE",
        ),
        ("list", 5, "1 < 2", "&lt;", "Pas de code INSEE"),
    ]


def test_malformed_geocoder_responses_are_skipped(spark, tmp_path, out_dir):
    def make_feature(code, **extra_fields):
        return {"properties": {"id": code, "name": "L'ÎLE"}, **extra_fields}

    polygon = {"geometry": {"coordinates": [[[1, 2]]]}}
    features = [
        make_feature("20004"),
        make_feature("2A004_1"),
        None,
        make_feature("2B001", geometry={"coordinates": [9, 42.5]}),
    ]
    valid_json = json.dumps(
        {"features": [*features, make_feature("2A002", **polygon)], "query": "x"}
    )
    malformed = [
        valid_json[:-4],
        valid_json + "}",
        valid_json.replace('"query"', "'query'"),
        f"[{valid_json}]",
        "",
        None,
    ]
    responses = [
        {"reply_id": reply_id, "dep": "20", "ville": "x", "reply_text": text}
        for reply_id, text in enumerate([valid_json, *malformed])
    ]
    write_tables(tmp_path, geocoder_replies=responses)
    result_df = geocoder_supplement_build(spark, tmp_path, out_dir)
    assert collect_tuples(result_df) == [
        (0, 4, "20", "2B001", "L'Île", None, 42.5, 9.0),
        (0, 5, "20", "2A002", "L'Île", None, None, None),
    ]
    assert (
        read_report(spark, out_dir, "geocoder_supplement_build")["unusable_replies"]
        == 6
    )


def test_csv_handover_round_trips_arbitrary_text(spark, tmp_path, out_dir):
    rng = random.Random(4)
    edge_cases = ["e\N{COMBINING ACUTE ACCENT}", "\N{BOM}", "null", "007", "\N{FIRE}"]
    fragments = [*' ;"\\\n\r\t#,\0é', "\r\n", *edge_cases]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(3000)),
    ]
    texts += ["long; remark " * 100_000, "", None]
    fires = [
        {"numero": n, "nature": text, "commentaire": text}
        for n, text in enumerate(texts)
    ]
    result_df = register_csv_handover(
        spark, write_tables(tmp_path, fires=fires), out_dir
    )
    mismatches = [
        (texts[index], *values)
        for index, *values in collect_tuples(
            result_df, "numero", "nature", "commentaire"
        )
        if values != [texts[index] or None] * 2
    ]
    assert (result_df.count(), mismatches) == (len(texts), [])


def test_csv_handover_rejects_mismatched_header(spark, tmp_path, out_dir):
    register_csv_handover(
        spark, write_tables(tmp_path, fires=[{"numero": 1, "annee": 2}]), out_dir
    )
    table = JobOutput(spark, out_dir, "register_csv_handover").csv("register")
    (csv_path,) = Path(table.folders()[0]).glob("*.csv")
    swapped_csv = csv_path.read_text().replace("numero;annee", "annee;numero")
    csv_path.with_name("swapped.csv").write_text(swapped_csv)
    with pytest.raises(Exception, match="header does not conform"):
        table.read().collect()


def test_request_plan_accepts_years_and_last_day(spark, tmp_path, out_dir):
    station_specs = [
        ("LE  COL", True),
        ("LE_ COL", True),
        ("Pic", True),
        ("Pic", None),
        ("Pic", False),
    ]
    stations = [
        {"poste": str(n), "dep": "06", "nom": name, "poste_ouvert": is_open}
        for n, (name, is_open) in enumerate(station_specs)
    ]
    data_dir = write_tables(tmp_path, stations=stations)
    plan = collect_tuples(
        station_request_plan(spark, data_dir, out_dir, [2023, 2024], "12-31")
    )
    assert [row[-1] for row in plan] == [True] * 4 + [False] * 2
    period = "2024-01-01T00:00:00Z", "2024-12-31T23:59:59Z"
    assert plan[1] == ("0", 2024, *period, "06/06_LE__COL_2024.csv", True)
