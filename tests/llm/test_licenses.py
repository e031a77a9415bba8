import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm.license_templates import Template
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.queries import license_report
from riskloom.llm.queries_sql import LICENSE_FAMILY_POSITIONS_SQL
from tests.llm.made_up import generate_text
from tests.support import assert_same_rows, run_sql

# A synthetic 20-word license notice in which "the same terms" appears twice.
LICENSE_NOTICE = "you may share this work under the same terms provided that every copy names its maker and the same terms"


def matches(scanned_df) -> dict:
    return {
        row.doc_id: (row.n_words, [tuple(match) for match in row.matches])
        for row in scanned_df.collect()
    }


def test_report_matches_reference_sql_without_python_udfs(spark, sample_dir):
    report_df = license_report(spark, sample_dir)
    expected = run_sql(LICENSE_FAMILY_POSITIONS_SQL, sample_dir)
    actual = report_df.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert {"", "gpl,gpl-3.0", "cc-by,cc-by-nc", "all-rights-reserved"} <= set(
        actual["labels"].to_pylist()
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_merges_adjacent_diagonals_and_verifies_span(documents):
    docs_df = documents(
        f"one two {LICENSE_NOTICE} {LICENSE_NOTICE}",
        LICENSE_NOTICE.replace("provided", "provided always"),
        LICENSE_NOTICE.replace("every copy ", ""),
        LICENSE_NOTICE.replace("work", "song"),
        " ".join(LICENSE_NOTICE.split()[:12]),
        " ".join(LICENSE_NOTICE.split()[10:] + LICENSE_NOTICE.split()[:10]),
    )
    assert matches(
        scan_licenses(docs_df, [Template("share", LICENSE_NOTICE, 0.75)])
    ) == {
        0: (42, [(2, 22, "share", 1.0), (22, 42, "share", 1.0)]),
        1: (21, [(0, 21, "share", 0.95)]),
        2: (18, [(0, 18, "share", 0.9)]),
        3: (20, [(0, 20, "share", 0.95)]),
        4: (12, []),
        5: (20, []),
    }


def test_handles_edge_case_rows(documents):
    docs_df = documents(
        None,
        "",
        "CC-BY cc_by",
        "MİT License, mit licenses, émit license, apache\u00a0license",
        generate_text(200_000, 1) + " MIT\nLicense",
        (None, "Apache License"),
        (9, "cc by"),
        (9, "cc by"),
    )
    scanned_df = scan_licenses(
        docs_df.withColumns(
            dict.fromkeys(["words", "position", "matches", "hash"], F.lit(1))
        )
    )
    assert scanned_df.count() == 7
    assert matches(scanned_df) == {
        0: (0, []),
        1: (0, []),
        2: (4, [(0, 2, "cc-by", 1.0), (2, 4, "cc-by", 1.0)]),
        3: (7, []),
        4: (200_002, [(200_000, 200_002, "mit", 1.0)]),
        None: (2, [(0, 2, "apache", 1.0)]),
        9: (2, [(0, 2, "cc-by", 1.0)]),
    }
    assert scan_licenses(documents()).count() == 0


def test_rejects_template_without_words(documents):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(), [Template("blank", "...")])
