"""Operators that drop rows leave every column of the others alone."""

from quorum.llm.decontamination import drop_contaminated
from quorum.llm.exact_dedup import drop_copies
from quorum.llm.near_dedup import drop_near_copies

from .conftest import prose

NAMES = "_sha _kept_id _kept_key _found_id _found_key row row_id row_key key digest component _body".split()


def test_columns_with_inner_names_stay(spark):
    text = prose(1, 40)
    rows = [(1, text, *range(len(NAMES))), (2, text, *range(len(NAMES))), (3, prose(2, 40), *range(len(NAMES)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in NAMES))
    items = spark.createDataFrame([(1, rows[2][1])], "item_id long, text string")
    for found, ids in ((drop_copies(docs), [2, 3]), (drop_near_copies(docs), [1, 3]), (drop_contaminated(docs, items), [1, 2])):
        assert found.columns == docs.columns
        assert sorted(map(tuple, found.collect())) == [r for r in rows if r[0] in ids]
