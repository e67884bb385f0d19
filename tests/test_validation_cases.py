"""Each validation rule fails on its own single change to a valid matrix."""

import pytest

from countvault.plans.stages import Stages
from tests.builders import BASE_MATRIX, BASE_SHEET, drop_column, lines_of, make_landing, replace_cell

SWAPPED = "".join("\t".join([b, a, *rest]) + "\n" for a, b, *rest in (line.split("\t") for line in lines_of(BASE_MATRIX)))
HEADER = lines_of(BASE_MATRIX)[0] + "\n"

CASES = [
    # (name, matrix, sheet, threshold, first failure)
    ("valid", BASE_MATRIX, BASE_SHEET, 0.0, None),
    ("swapped leading columns", SWAPPED, BASE_SHEET, 0.0, "leading_columns"),
    ("no Status column", BASE_MATRIX, drop_column(BASE_SHEET, 3), 0.0, "required_columns"),
    ("header-only matrix", HEADER, BASE_SHEET, 0.0, "non_empty"),
    ("header-only sheet", BASE_MATRIX, "FileName\tSampleName\tCellType\tStatus\n", 0.0, "non_empty"),
    ("blank gene id", replace_cell(BASE_MATRIX, 1, 0, ""), BASE_SHEET, 0.0, "id_present"),
    ("fractional gene id", replace_cell(BASE_MATRIX, 1, 0, "5501.5"), BASE_SHEET, 0.0, "id_present"),
    ("repeated gene id", replace_cell(BASE_MATRIX, 2, 0, "5501"), BASE_SHEET, 0.0, "id_unique"),
    ("same id written twice ways", replace_cell(BASE_MATRIX, 2, 0, "5501.0"), BASE_SHEET, 0.0, "id_unique"),
    ("length NA", replace_cell(BASE_MATRIX, 1, 1, "NA"), BASE_SHEET, 0.0, "length_present"),
    ("fractional length", replace_cell(BASE_MATRIX, 1, 1, "0.5"), BASE_SHEET, 0.0, "length_present"),
    ("zero length", replace_cell(BASE_MATRIX, 1, 1, "0"), BASE_SHEET, 0.0, "length_positive"),
    ("no libraries", drop_column(drop_column(BASE_MATRIX, 3), 2), BASE_SHEET, 0.0, "has_libraries"),
    ("two libraries one sample", replace_cell(BASE_MATRIX, 0, 3, "TQ7-A_lane2"), BASE_SHEET, 0.0,
     "library_ids_unique"),
    ("sample named twice", BASE_MATRIX, replace_cell(BASE_SHEET, 2, 1, " TQ7.A "), 0.0, "sheet_ids_unique"),
    ("unknown sample", BASE_MATRIX, replace_cell(BASE_SHEET, 2, 1, "TQ7.C"), 0.0, "samples_match"),
    ("blank count", replace_cell(BASE_MATRIX, 1, 2, ""), BASE_SHEET, 0.0, "counts_present"),
    ("NA count", replace_cell(BASE_MATRIX, 1, 2, "NA"), BASE_SHEET, 0.0, "counts_present"),
    ("short row", BASE_MATRIX.replace("\t12\t0\n", "\t12\n"), BASE_SHEET, 0.0, "counts_present"),
    ("long row", BASE_MATRIX.replace("\t12\t0\n", "\t12\t0\t1\n"), BASE_SHEET, 0.0, "row_width"),
    ("negative count", replace_cell(BASE_MATRIX, 1, 2, "-1"), BASE_SHEET, 0.0, "counts_non_negative"),
    ("negative fraction", replace_cell(BASE_MATRIX, 1, 2, "-1.5"), BASE_SHEET, 0.0, "counts_non_negative"),
    ("fractional count", replace_cell(BASE_MATRIX, 1, 2, "2.5"), BASE_SHEET, 0.0, "counts_integral"),
    ("infinite count", replace_cell(BASE_MATRIX, 1, 2, "inf"), BASE_SHEET, 0.0, "counts_integral"),
    ("text count", replace_cell(BASE_MATRIX, 1, 2, "abc"), BASE_SHEET, 0.0, "counts_integral"),
    ("beyond 2^63", replace_cell(BASE_MATRIX, 1, 2, "9223372036854775808"), BASE_SHEET, 0.0, "counts_integral"),
    ("fraction first, blank second", replace_cell(replace_cell(BASE_MATRIX, 1, 2, "2.5"), 1, 3, ""), BASE_SHEET,
     0.0, "counts_integral"),
    ("blank first, fraction second", replace_cell(replace_cell(BASE_MATRIX, 1, 2, ""), 1, 3, "2.5"), BASE_SHEET,
     0.0, "counts_present"),
    ("blank status, threshold 0", BASE_MATRIX, replace_cell(BASE_SHEET, 2, 3, ""), 0.0, "metadata_null_fraction"),
    ("blank status, threshold 1/8", BASE_MATRIX, replace_cell(BASE_SHEET, 2, 3, ""), 0.125, None),
    ("zero count", replace_cell(BASE_MATRIX, 1, 2, "0"), BASE_SHEET, 0.0, None),
    ("count 4.0", replace_cell(BASE_MATRIX, 1, 2, "4.0"), BASE_SHEET, 0.0, None),
    ("count 1e3", replace_cell(BASE_MATRIX, 1, 2, "1e3"), BASE_SHEET, 0.0, None),
    ("count 2^53 + 1", replace_cell(BASE_MATRIX, 1, 2, "9007199254740993"), BASE_SHEET, 0.0, None),
    ("sheet reordered", BASE_MATRIX, "".join("\t".join(line.split("\t")[::-1]) + "\n" for line in lines_of(BASE_SHEET)), 0.0, None),
    ("extra sheet column", BASE_MATRIX, BASE_SHEET.replace("Status\n", "Status\tNotes\n").replace("treated\n", "treated\tfree text\n"), 0.0, None),
    ("CRLF and byte-order mark", "\ufeff" + BASE_MATRIX.replace("\n", "\r\n"), BASE_SHEET.replace("\n", "\r\n"),
     0.0, None),
    ("quoted header names", BASE_MATRIX.replace("EntrezGeneID\tLength", '"EntrezGeneID"\t"Length"'), BASE_SHEET,
     0.0, None),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    landing = make_landing(spark, [
        {"submission_id": i + 1, "matrix": m, "sheet": s, "threshold": t} for i, (_, m, s, t, _) in enumerate(CASES)
    ])
    st = Stages(landing)
    return st, {r.submission_id: r for r in st.validated.collect()}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_first_failure(outcomes, index):
    _, rows = outcomes
    name, _, _, _, expected = CASES[index]
    row = rows[index + 1]
    assert row.first_failure == expected, name
    assert row.status == ("PASS" if expected is None else "FAIL")


def test_valid_matrix_counts(outcomes):
    _, rows = outcomes
    r = rows[1]
    assert (r.gene_count, r.sample_count, r.expression_value_count, r.metadata_null_fraction) == (3, 2, 6, 0.0)


def test_null_fraction_and_reconcile(outcomes):
    st, _ = outcomes
    fractions = {r.submission_id: r for r in st.validation.metadata_null_fraction().collect()}
    blank_status = [i + 1 for i, c in enumerate(CASES) if c[0] == "blank status, threshold 0"][0]
    assert fractions[blank_status].fraction == 0.125 and fractions[blank_status].null_cells == 1
    unknown = [i + 1 for i, c in enumerate(CASES) if c[0] == "unknown sample"][0]
    recon = sorted((r.sample_id, r.side) for r in st.validation.reconcile_samples().collect()
                   if r.submission_id == unknown)
    assert recon == [("TQ7.B", "missing"), ("TQ7.C", "extra")]


def test_curated_rows_of_valid_case(outcomes):
    st, _ = outcomes
    expr = sorted(tuple(r)[1:] for r in st.expression.collect() if r.submission_id == 1)
    assert expr == [
        (5501, "TQ7.A", "TQ7-A_lane1", 12), (5501, "TQ7.B", "TQ7-B_lane4", 0),
        (5777, "TQ7.A", "TQ7-A_lane1", 3), (5777, "TQ7.B", "TQ7-B_lane4", 9),
        (90210, "TQ7.A", "TQ7-A_lane1", 0), (90210, "TQ7.B", "TQ7-B_lane4", 5),
    ]
    groups = {(r.submission_id, r.sample_id): r.group_name for r in st.samples.collect()}
    assert groups[(1, "TQ7.A")] == "stromal.treated"
    relaxed = [i + 1 for i, c in enumerate(CASES) if c[0] == "blank status, threshold 1/8"][0]
    assert groups[(relaxed, "TQ7.B")] == "immune.nan"
