"""Conversation openings, spelling variants and licence notices against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from postpulse.llm import license_scan, list_digests, prefix_trie, spelling

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def conversations(seed=3):
    """Made-up turns: shared openings, copies, growing logs of one chat, a long chat."""
    rng = random.Random(seed)
    chats = [[rng.choice("xyz") for _ in range(rng.randint(0, 9))] for _ in range(60)]
    chats += [list("abcdefghij")[:n] for n in range(11)] + [list("abcde")] * 20
    chats += [["a"] * 70, ["a"] * 64 + ["b"] * 3, [None, "", "é"], ["", None, "é", "x"]]
    return dict(enumerate(chats))


def expected_nodes(chats):
    members, ends = defaultdict(list), Counter()
    for conv_id, chat in chats.items():
        texts = tuple(text or "" for text in chat)
        ends[texts] += 1
        for depth in range(len(texts) + 1):
            members[texts[:depth]].append(conv_id)
    nodes = Counter()
    for opening, ids in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        saved = sum((len(members[o]) - 1) * len(o[-1].encode()) for o in below if o)
        leaves = sum(not any(p[:-1] == o for p in below if p) for o in below)
        children = sum(len(o) == len(opening) + 1 for o in below)
        parent = min(members[opening[:-1]]) if opening else None
        nodes[(min(ids), len(opening), parent, len(ids), children, leaves, saved)] += 1
    return nodes


@pytest.mark.parametrize("batches", [1, 3])
def test_trie_of_conversations(spark, batches):
    chats = conversations()
    rows = [(c, i, "user", text, "extra") for c, chat in chats.items() for i, text in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, place int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    trie = prefix_trie.prefix_trie(turns.repartition(3), ids, batches)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert Counter(tuple(r) for r in trie.nodes.select(columns).collect()) == expected_nodes(chats)
    ends = defaultdict(set)
    for row in trie.ends.collect():
        ends[row.node].add(row.conv_id)
    alike = defaultdict(set)
    for conv_id, chat in chats.items():
        alike[tuple(text or "" for text in chat)].add(conv_id)
    assert sorted(map(sorted, ends.values())) == sorted(map(sorted, alike.values()))


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, place int, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns.select("conv_id")).nodes.isEmpty()


def test_digests_of_lists(spark, monkeypatch):
    import hashlib

    lists = {"a": range(2500), "b": [7], "c": range(5, 1005), None: [1, 2]}
    rows = [(k, v) for k, values in lists.items() for v in values]
    random.Random(1).shuffle(rows)
    found = list_digests.sorted_list_digests(spark.createDataFrame(rows, "key string, value long").where("key is not null"))
    expected = {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items() if k}
    assert {r.key: r.sha256 for r in found.collect()} == expected


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def test_spelling_variants(spark):
    rng = random.Random(4)
    words = Counter({w: rng.randint(1, 400) for w in ("".join(rng.choices("aabcé", k=rng.randint(1, 8))) for _ in range(700))})
    words.update({"colour": 900, "color": 150, "colr": 20, "colur": 20, "ab": 10, "a\U0001f600b": 2})
    expected = {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        form = min(near, key=lambda other: (-words[other], other), default=None)
        expected[word] = (len(near), form if form and words[form] >= 5 * n else None)

    def root(word):
        return root(expected[word][1]) if expected[word][1] else word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: (r.n_near, r.form, r.form_n, r.root) for r in spelling.variant_groups(table).collect()}
    assert found == {w: (n, form, words[form] if form else None, root(w)) for w, (n, form) in expected.items()}
    assert spelling.variant_groups(table.limit(0)).isEmpty()


def test_counted_words(spark):
    rows = spark.createDataFrame([(w,) for w in ["one", "one", "", None, "to", "to", "three"]], "word string")
    assert [tuple(r) for r in spelling.count_words(rows, 3, 2).collect()] == [("one", 2)]


MIT = license_scan.LICENCES[0].text


def test_licence_notices(spark):
    edited = MIT.replace("free of charge to any person", "free of charge, to every single person").upper()
    texts = [
        None, "", " .,", "cc by", "CC-BY-NC 4.0", "all rights\nreserved", "all rights are reserved", "xcc by",
        "General Public License. General public license; GNU general public License, version 3", "É cc by",
        f"before {edited} after", MIT[:60], "word " * 5000 + "Released under the MIT License.",
        "cc cc by by cc by", "free software", "cc by",
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, held int, words string")
    found = license_scan.scan(docs).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        places = {
            (at, number)
            for number, notice in enumerate(license_scan.PHRASES)
            for at in range(len(words))
            if words[at : at + len(notice.words)] == notice.words
        }
        assert row.n_words == len(words)
        assert {(f.start, f.notice) for f in row.found if f.notice < len(license_scan.PHRASES)} == places
    labels = [{f.label for f in row.found} for row in found]
    assert labels[4] == {"cc-by", "cc-by-nc"} and labels[8] == {"gpl", "gpl-3.0"}
    assert labels[10] == labels[12] == {"mit"} and not labels[11] and not labels[14]
    assert license_scan.scan(docs.limit(0)).isEmpty()
