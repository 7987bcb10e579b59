"""Line de-duplication whatever the line ends, and beside columns with clashing names."""

from fermata.llm.lines import without_repeated_lines


def test_copies_with_other_line_ends_and_clashing_columns(frame):
    text = "one line here\n\ntwo line here\nthree line here"
    rows = [(1, text, 7, "a", -1), (2, text.replace("\n", "\r\n"), 8, "b", -1), (3, f"own\n\t{text} ", 9, "c", -1), (4, None, None, None, None)]
    got = without_repeated_lines(frame(rows, "doc_id long, text string, covered int, _covered string, n_removed_lines long"))
    assert got.columns == ["doc_id", "text", "covered", "_covered", "n_removed_lines"]
    found = {r["doc_id"]: tuple(r)[1:] for r in got.collect()}
    assert found[1] == (text, 7, "a", 0) and found[4] == (None, None, None, 0)
    assert found[2][0].strip() == "" and found[2][1:3] == (8, "b") and found[2][3] >= 3
    assert found[3][0].strip() == "own" and found[3][1:3] == (9, "c")
