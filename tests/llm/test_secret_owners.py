"""Who holds a secret decides whether it looks live."""

from eventlens.llm import secrets


def test_one_owner_with_two_repositories(spark):
    # Credentials made up for the test.
    own, shared = "Zk3" + "aB7x" * 6, "Qm9" + "cD2y" * 6
    rows = [(1, own, "org/a"), (2, own, "org/b"), (3, shared, "org/a"), (4, shared, "other/a")]
    found = {r.id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(len(found[i].spans), found[i].n_live, found[i].live_repositories) for i in (1, 2, 3, 4)] == [(1, 1, 2), (1, 1, 2), (0, 0, 0), (0, 0, 0)]
