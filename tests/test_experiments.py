import pytest

from spark_tabular.plans import experiments as E


def test_greedy_rules_with_closed_form_scorer():
    # A made-up additive scorer: each column adds a fixed gain.
    gains = {"a": 0.1, "b": 0.3, "c": 0.3, "d": 0.0, "e": -0.2}
    def score(subsets):
        return [0.5 + sum(gains[c] for c in cols) for cols in subsets]

    hist = E.greedy_forward(list(gains), score, max_selected=8)
    assert [c for _, c, _ in hist] == ["b", "c", "a", "d"]  # ties go to the earlier column; a gain of 0 continues
    scores = [s for _, _, s in hist]
    assert scores == sorted(scores)
    assert len(E.greedy_forward(list(gains), score, max_selected=2)) == 2


def test_greedy_first_step_always_accepted_and_empty_fails():
    hist = E.greedy_forward(["x", "y"], lambda subsets: [-1.0 * len(c) for c in subsets])
    assert [c for _, c, _ in hist] == ["x"]
    with pytest.raises(ValueError):
        E.greedy_forward(["x"], lambda subsets: [1.0] * len(subsets), usable=lambda cols: False)


def test_unusable_candidates_are_skipped():
    hist = E.greedy_forward(["const", "x"], lambda subsets: [0.6] * len(subsets), usable=lambda cols: "const" not in cols)
    assert [c for _, c, _ in hist] == ["x"]


def test_first_selected_column_on_trips(spark, sf0001):
    hist = E.forward_selection_history(spark, sf0001, max_selected=1)
    assert hist[0][1] == "traffic_congestion_index"
