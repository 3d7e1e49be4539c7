import hashlib
import heapq
import itertools

import numpy as np
import pytest

from loomkit.llm import dialogue_repair

VALID = {"u": "2", "a": "3"}


def cheapest(letters):
    """Brute force: the least (cost, audit) over all edits, by a search that
    keeps whole audits.  States: 0 start, 1 after s, 2 after u, 3 after a."""
    queue, done = [(0, "", 0, 0)], {}
    while queue:
        cost, audit, at, state = heapq.heappop(queue)
        if (at, state) in done and done[at, state] < (cost, audit):
            continue
        done[at, state] = (cost, audit)
        if at == len(letters) and state in (0, 3):
            continue
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state))
            if letter != "x":
                more = 5 if letter.isupper() else 0
                for role in "sua":
                    ok = {"s": state == 0, "u": state in (0, 1, 3), "a": state == 2}[role]
                    to = {"s": 1, "u": 2, "a": 3}[role]
                    if ok and role == letter.lower():
                        heapq.heappush(queue, (cost + more, audit + "K", at + 1, to))
                    if ok and role != "s":
                        heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, to))
        heapq.heappush(queue, (cost + 5, audit + "I", at, 3 if state == 2 else 2))
    return min(done[len(letters), s] for s in (0, 3) if (len(letters), s) in done)


def test_plans_equal_a_search_over_all_edits():
    signatures = ["".join(p) for n in range(5) for p in itertools.product("suoUAx", repeat=n)]
    random = np.random.default_rng(3)
    signatures += ["".join(random.choice(list("suaoSUAOx"), 12)) for _ in range(300)]
    endings = dialogue_repair.Endings()
    for letters in sorted(signatures, key=lambda s: s[::-1]):
        best = endings.best(letters)
        assert (best.cost, dialogue_repair.edit_list(best)[0]) == cheapest(letters), letters


def test_common_endings_share_their_nodes():
    endings = dialogue_repair.Endings()
    endings.best("sua" * 3 + "ua")
    nodes = list(endings.nodes)
    endings.best("x" + "ua")
    assert all(a is b for a, b in zip(nodes[:3], endings.nodes))


# Chat turns made up for the tests.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "assistant", "No end"), (4, "assistant", "Yes. \n")],
    3: [(None, None, "Who?"), (2, "tool", "\x0b \t"), (5, "assistant", "I.")],
    4: [(7, "user", None)],
    None: [(1, "assistant", "A!"), (1, "assistant", "B!")],
}


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(c, *r, "x") for c, rs in CHATS.items() for r in rs],
                                 "conv_id bigint, turn bigint, role string, text string, row string")
    listed = spark.createDataFrame([(i,) for i in [*CHATS, 9, 9]], "conv_id bigint")
    return {r.conv_id: r for r in dialogue_repair.repaired(rows, listed).collect()}


def test_faults_and_repairs(found):
    assert set(found) == {*CHATS, 9}
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK") and [t.text for t in found[1].turns] == ["Be kind.", "Hi?", "Hello."]
    assert found[2][1:8] == (2, 0, 1, 1, 2, 4, "KDDK") and [t.role for t in found[2].turns] == ["user", "assistant"]
    assert found[3][1:8] == (2, 1, 0, 0, 2, 3, "RDK") and [tuple(t) for t in found[3].turns] == [("user", "Who?"), ("assistant", "I.")]
    assert found[4][1:8] == (0, 1, 0, 0, 0, 2, "D") and found[4].turns == []
    assert found[None][1:8] == (0, 0, 0, 0, 1, 1, "RK") and found[9][1:8] == (0, 0, 0, 0, 0, 0, "") and found[9].turns == []


def test_no_rows(spark):
    assert dialogue_repair.repaired(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_equal_conversations_have_one_plan(spark):
    text = hashlib.sha256(b"a long text").hexdigest() * 50 + "."
    rows = spark.range(900).selectExpr("id % 300 as conv_id", "id div 300 as turn",
                                       "element_at(array('user', 'user', 'assistant'), int(id div 300) + 1) as role",
                                       f"concat(id, '{text}') as text")
    kinds = {(r.cost, r.audit, len(r.turns)) for r in dialogue_repair.repaired(rows).collect()}
    assert kinds == {(2, "DKK", 2)}
