from collections import defaultdict
from hashlib import sha256
from itertools import cycle

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support import assert_same_rows
from tillscope.llm import hash_tree, queries
from tillscope.llm.manifest import EMPTY_DIGEST, Manifest, compute_root_from_proof


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_digest(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        levels.append(
            nodes := [
                digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
            ]
        )
    return levels


def reference_audit(rows, copied_rows):
    """Yield each row's expected audit record.

    A record holds the row's ID, leaf, subroot, root and proof digest, the Merkle root recomputed with
    the copied row substituted for the original, and whether the two roots match.
    """
    rows_by_lang = defaultdict(list)
    for row, copied_row in sorted(
        zip(rows, copied_rows),
        key=lambda pair: (
            pair[0][0] is not None,
            pair[0][0],
            reference_leaf_digest(pair[0]),
        ),
    ):
        rows_by_lang[row[2]].append((row, copied_row))
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        build_tree_levels([reference_leaf_digest(row) for row, _ in rows_by_lang[lang]])
        for lang in langs
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees])

    def get_proof(levels, leaf_index):
        return [
            node
            for height, level in enumerate(levels)
            for node in level[(leaf_index >> height) ^ 1 :][:1]
        ]

    def recompute_root(levels, leaf_index, new_leaf):
        leaves = levels[0]
        return (
            levels[-1][0]
            if new_leaf == leaves[leaf_index]
            else build_tree_levels(
                [*leaves[:leaf_index], new_leaf, *leaves[leaf_index + 1 :]]
            )[-1][0]
        )

    for tree_index, (lang, tree) in enumerate(zip(langs, trees)):
        for leaf_index, (row, copied_row) in enumerate(rows_by_lang[lang]):
            new_root = recompute_root(
                top_tree,
                tree_index,
                recompute_root(tree, leaf_index, reference_leaf_digest(copied_row)),
            )
            proof_digest = digest(
                *get_proof(tree, leaf_index), *get_proof(top_tree, tree_index)
            )
            yield row[0], tree[0][leaf_index], tree[-1][0], top_tree[-1][
                0
            ], proof_digest, new_root, new_root == top_tree[-1][0]


def table(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string"
    )
    return with_extra_columns(
        docs.coalesce(2), "part", "digest", "position", "leaf", "row"
    )


def make_edge_case_rows():
    sizes = {None: 3, "": 1, "en": 37, "de": 4, "fr": 5, "😀": 16, "￿": 17}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    texts = cycle([*EDGE_CASE_TEXTS, "-", "1:a"])
    rows = [
        (50 - 3 * n, n % 3 and "web" or None, lang, n % 4 or None, next(texts))
        for n, lang in enumerate(langs)
    ]
    return [
        *rows,
        rows[6],
        (None, None, "en", 1, "no id"),
        (rows[7][0], "other", "en", 0, generate_text(1, 100_000)),
    ]


def tamper_with_rows(rows):
    return [
        (*row[:4], "forged") if index % 5 == 0 and index < 80 else row
        for index, row in enumerate(rows)
    ]


def flatten_tree(node):
    return [
        node,
        *(descendant for child in node.children for descendant in flatten_tree(child)),
    ]


@pytest.mark.parametrize("place", [0, 5, 10])
def test_replace_leaf_copies_only_its_path_and_preserves_original_tree(place):
    leaves = [digest(str(i)) for i in range(11)]
    tree = hash_tree.build(leaves, 4)
    updated_tree = hash_tree.replace_leaf(
        tree, hash_tree.get_path_sides(place, 4), EMPTY_DIGEST
    )
    assert (
        len(set(map(id, flatten_tree(updated_tree))) - set(map(id, flatten_tree(tree))))
        == 5
    )
    assert tree.digest == build_tree_levels(leaves)[-1][0]
    assert (
        updated_tree.digest
        == build_tree_levels([*leaves[:place], EMPTY_DIGEST, *leaves[place + 1 :]])[-1][
            0
        ]
    )


def test_single_tier_audit_matches_reference_on_edge_cases(spark):
    rows = make_edge_case_rows()
    audit = queries.audited_documents(
        table(spark, rows), table(spark, tamper_with_rows(rows))
    )
    assert_same_rows(audit, reference_audit(rows, tamper_with_rows(rows)))


def test_multi_tier_audit_matches_reference_after_reopening(spark, tmp_path):
    rows = make_edge_case_rows()
    manifest_dir = str(tmp_path / "manifest")
    Manifest.write(table(spark, rows), manifest_dir, block_levels=2)
    manifest = Manifest.open(spark, manifest_dir)
    expected = list(reference_audit(rows, tamper_with_rows(rows)))
    audit = manifest.audit(table(spark, tamper_with_rows(rows)))
    actual = audit.withColumn(
        "folded", compute_root_from_proof(audit.leaf, audit.sides, audit.siblings)
    ).collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.leaf,
                r.subroot,
                r.root,
                digest(*r.siblings),
                r.changed_root or r.folded,
            )
            for r in actual
        ],
        [row[:-1] for row in expected],
    )
    assert {row.folded for row in actual} == {manifest.root}
    changed_rows = [row for row in actual if row.changed_leaf]
    assert len(changed_rows) == 16 and all(
        r.copied[len(r.sides) - 1 :] == [r.changed_root] for r in changed_rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        Manifest.write(table(spark, rows[:1]), manifest_dir)


def test_single_row_manifest_uses_leaf_as_root_and_detects_missing_and_added_rows(
    spark,
):
    row = (1, "web", "en", 1, "a")
    added_row = (2, "web", "en", 1, "b")
    manifest = Manifest.write(table(spark, [row]))
    assert_same_rows(
        manifest.proofs(),
        [
            (
                1,
                reference_leaf_digest(row),
                reference_leaf_digest(row),
                reference_leaf_digest(row),
                "",
                [],
            )
        ],
    )
    assert_same_rows(
        manifest.audit(table(spark, [added_row])).select(
            "changed_leaf", "changed_root"
        ),
        [(EMPTY_DIGEST, EMPTY_DIGEST)],
    )
    assert_same_rows(
        manifest.unlisted(table(spark, [row, added_row])),
        [(2, reference_leaf_digest(added_row))],
    )


def test_empty_table_has_no_root(spark):
    manifest = Manifest.write(table(spark, []))
    assert manifest.root is None and manifest.audit(table(spark, [])).collect() == []
