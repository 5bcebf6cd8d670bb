"""Export records do not depend on where the chunks were cut."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.sources.exports import assemble_export_chunks, export_amount_totals

HEADER = "version,account_code,line_item,month,amount,comment\n"
# Made-up planning records: an empty comment, a comma inside a comment, a non-number amount.
RECORDS = [
    "V0,4000,Opex,2024-01,191.96,",
    "V0,4001,Travel,2024-02,12.5,plan, with comma",
    "V1,4002,Rent,2024-01,n/a,né",
    "V1,4003,Rent,2024-01,1000,long " + "z" * 40,
]
TEXT = HEADER + "\n".join(RECORDS) + "\n"


def chunks_of(text, cuts):
    bounds = [0] + sorted(set(c for c in cuts if 0 < c < len(text))) + [len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def assemble(spark, pieces, export_id="e1", drop=None, repeat=None):
    rows = [(export_id, i, p) for i, p in enumerate(pieces) if i != drop]
    if repeat is not None:
        rows.append(rows[repeat])
    return assemble_export_chunks(spark.createDataFrame(rows, "export_id string, chunk int, body string"))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=len(TEXT) - 1), max_size=12))
def test_same_records_for_any_cuts(spark, cuts):
    got = sorted(tuple(r) for r in assemble(spark, chunks_of(TEXT, cuts), repeat=0).collect())
    assert [r[1] for r in got] == [1, 2, 3, 4]
    assert got[1][7] == "plan, with comma" and got[0][7] == "" and got[2][6] is None
    assert got[3][7] == "long " + "z" * 40


def test_gap_makes_export_invalid(spark):
    pieces = chunks_of(TEXT, [10, 50, 90])
    assert assemble(spark, pieces, drop=2).count() == 0


def test_amount_totals(spark):
    rec = assemble(spark, chunks_of(TEXT, [33, 34, 35]))
    tot = {(r.version, r.month): (r.lines, r.amount) for r in export_amount_totals(rec).collect()}
    assert tot[("V1", "2024-01")] == (2, 1000.0) and tot[("V0", "2024-02")] == (1, 12.5)
