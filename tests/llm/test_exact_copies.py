import re
from collections import Counter, defaultdict

from ordermill.llm.exact_copies import find_exact_duplicates
from tests.llm.corpus import (
    documents,
    id_order,
    build_edge_case_documents,
    generate_text,
    count_rows_by,
)


def test_duplicate_groups_match_grouping_by_normalized_text(spark, as_if_large):
    texts = ["x" * length for length in (63, 64, 64, 65, 1088, 1088, 1089)] + [
        "x" * 63 + suffix for suffix in "éèé"
    ]
    texts += ["a b", "a \n b", "a\tb", " a b", "a b ", "A b", "a b\x00", "\n"] + [
        generate_text(1, 40)
    ] * 50
    texts += [generate_text(2, 30_000) + suffix for suffix in ("a", "b", "a")]
    rows = build_edge_case_documents() + [
        (500 - index, text, "s") for index, text in enumerate(texts)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=id_order) for ids in ids_by_text.values()]
    expected = Counter(
        (doc_id, ids[0], len(ids), rank == 0, "extra")
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )

    result_df = find_exact_duplicates(documents(spark, rows), carry=["row", "Kept"])
    assert (
        count_rows_by(result_df, "doc_id", "keep_id", "group_size", "kept", "row")
        == expected
    )
