"""File round trips and the table store, each in a fresh folder (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from docketlens import schemas
from docketlens.sources import files, tables


def _folder(scratch: str, label: str) -> str:
    os.makedirs(scratch, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{label}-", dir=scratch)


def _index_rows(spark):
    row = {f.name: None for f in schemas.GLOBAL_INDEX.fields}
    row.update(ucid="aaxd;;1:16-cv-1", court="aaxd", case_type="cv",
               filing_date=dt.date(2016, 3, 4),
               download_timestamp=dt.datetime(2021, 5, 6, 7, 8, 9, 123456),
               nature_suit='440 "Civil", Rights\nsecond line', case_flags=["CLOSED", "JURY"],
               num_entries=3, has_pro_se_party=False, num_defendants=1, num_plaintiffs=1,
               num_parties=2, nature_suit_code=440, is_closed=True, pending_cases_civil=5)
    other = dict(row, ucid="bbxd;;2:17-cr-2", court="bbxd", case_flags=[], case_name="")
    return spark.createDataFrame([row, other], schemas.GLOBAL_INDEX)


def test_csv_round_trip_keeps_values(spark, scratch):
    path = os.path.join(_folder(scratch, "csv"), "index")
    index = _index_rows(spark)
    files.write_csv(index, path)
    back = files.read_case_index_csv(spark, path)
    assert back.schema == index.schema
    # Nulls and empty text (case_name "") both come back as they were.
    assert sorted(back.collect()) == sorted(index.collect())


def test_csv_ids_written_as_floats_read_as_integers(spark, scratch):
    path = os.path.join(_folder(scratch, "floats"), "profile")
    spark.createDataFrame([("c1", "1394.0")], "ucid string, fjc_nid string").write.csv(
        path, header=True)
    back = files.read_typed_csv(spark, path, schemas.JUDGE_PROFILE.__class__(
        [schemas.JUDGE_PROFILE["ucid"], schemas.JUDGE_PROFILE["fjc_nid"]]))
    assert back.collect()[0]["fjc_nid"] == 1394


def test_json_fails_on_malformed_unless_captured(spark, scratch):
    folder = _folder(scratch, "json")
    with open(os.path.join(folder, "good.json"), "w") as fh:
        fh.write('{"ucid": "aaxd;;1:16-cv-1", "court": "aaxd", "docket": []}\n')
    with open(os.path.join(folder, "truncated.json"), "w") as fh:
        fh.write('{"ucid": "aaxd;;1:16-cv-2", "court": "aa\n')
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.read_case_json(spark, folder).collect()
    kept = files.read_case_json(spark, folder, corrupt_records=True)
    assert [r.ucid for r in kept.collect()] == ["aaxd;;1:16-cv-1"]
    assert files.corrupt_case_json(spark, folder).count() == 1
    # Capturing corrupt records must leave the declared document schema as it was.
    assert files.CORRUPT_RECORD not in schemas.CASE_DOC.fieldNames()


def test_json_fails_without_required_fields(spark, scratch):
    folder = _folder(scratch, "json-missing")
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('{"ucid": "aaxd;;1:16-cv-1"}\n')
    with pytest.raises((Py4JJavaError, PySparkException)):
        files.read_case_json(spark, folder).collect()


def test_pending_caseload_sheet(spark, scratch):
    folder = _folder(scratch, "sheet")
    path = os.path.join(folder, "pending.csv")
    # A made-up sheet: four preamble lines, CRLF endings, empty trailing columns.
    with open(path, "w", newline="") as fh:
        fh.write("Pending cases\r\nas of a date\r\n\r\nsource\r\n"
                 "abbreviation,civil,criminal,total,,\r\n"
                 " aaxd ,100,7,107,,\r\n"
                 "bbxd\t,#N/A,#N/A,#N/A,,\r\n")
    sheet = files.read_pending_caseload_sheet(spark, path)
    clean = {r.court: (r.pending_cases_civil, r.pending_cases_criminal)
             for r in tables.read_pending_caseload(sheet).collect()}
    assert clean == {"aaxd": (100, 7), "bbxd": (None, None)}


def test_biographies_reject_repeated_ids(spark):
    row = {f.name: None for f in schemas.JUDGE_BIO.fields}
    bios = spark.createDataFrame([dict(row, nid=1), dict(row, nid=1)], schemas.JUDGE_BIO)
    with pytest.raises((Py4JJavaError, PySparkException)):
        tables.validate_unique_key(bios, "nid", "judge_bios").collect()


def test_json_is_checked_whatever_columns_are_used(spark, scratch):
    folder = _folder(scratch, "json-wrong-type")
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('{"ucid": "aaxd;;1:16-cv-1", "court": "aaxd", "docket": "made-up text"}\n')
    for use in (lambda docs: docs.count(), lambda docs: docs.select("ucid").collect()):
        with pytest.raises((Py4JJavaError, PySparkException)):
            use(files.read_case_json(spark, folder))
    assert files.read_case_json(spark, folder, corrupt_records=True).select("ucid").count() == 0
    assert files.corrupt_case_json(spark, folder).count() == 1


def test_json_document_per_file_keeps_undeclared_fields(spark, scratch):
    folder = _folder(scratch, "json-files")
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('{\n "ucid": "aaxd;;1:16-cv-1",\n "court": "aaxd",\n "venue": "made up",\n "pages": {"n": 2}\n}\n')
    open(os.path.join(folder, "empty.json"), "w").close()
    docs = files.read_case_json(spark, folder, multiline=True, corrupt_records=True, other_fields="others")
    assert [(r.ucid, {name: value.toPython() for name, value in r.others.items()}) for r in docs.collect()] == [
        ("aaxd;;1:16-cv-1", {"venue": "made up", "pages": {"n": 2}})]


@pytest.mark.parametrize("rest", ["{}", '{"ucid": "b"}', " more", "]{}", "}", ","])
def test_a_file_with_more_than_one_object_is_unusable(spark, scratch, rest):
    folder = _folder(scratch, "json-rest")
    with open(os.path.join(folder, "doc.json"), "w") as fh:
        fh.write('{"ucid": "made up", "court": "aaxd"}' + rest)
    assert files.unusable_case_files(spark, folder).count() == 1


def test_a_folder_of_small_files_is_parsed_once_in_few_tasks(spark, scratch):
    folder = _folder(scratch, "json-small")
    for n in range(400):
        with open(os.path.join(folder, f"{n}.json"), "w") as fh:
            fh.write(f'{{"ucid": "made up {n}",\n "court": "aaxd"}}' if n else "no document")
    opening = spark.conf.get("spark.sql.files.openCostInBytes")
    docs, unusable = files.parsed_case_files(spark, folder)
    assert docs.select("ucid").distinct().count() == 399
    assert [os.path.basename(r.path) for r in unusable.collect()] == ["0.json"]
    assert docs.columns == files.read_case_json(spark, folder, multiline=True, corrupt_records=True).columns
    assert len(docs.inputFiles()) <= 5
    assert spark.conf.get("spark.sql.files.openCostInBytes") == opening
