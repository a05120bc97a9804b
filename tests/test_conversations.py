"""Reply conversations against a plain walk through the same replies."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from postpulse import jobs
from postpulse.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_equal_a_walk_through_replies(spark, folder):
    base = os.path.join(data_root(), folder)
    posts = {row.status_id: row for row in tables.statuses(spark, base).collect()}
    labels = {row.status_id: row.label for row in jobs.lexicon_annotate_statuses(spark, base).collect()}
    near = defaultdict(set)
    for post in posts.values():
        if post.reply_to_id is not None and post.reply_to_id != post.status_id:
            near[post.status_id].add(post.reply_to_id)
            near[post.reply_to_id].add(post.status_id)
    expected, seen = {}, set()
    for first in sorted(near):
        if first in seen:
            continue
        found, ahead = {first}, [first]
        while ahead:
            new = near[ahead.pop()] - found
            found |= new
            ahead.extend(new)
        seen |= found
        held = [posts[i] for i in found if i in posts]
        counts = [sum(labels[p.status_id] == k for p in held) for k in ("positive", "negative", "neutral")]
        decided = counts[0] + counts[1]
        expected[first] = (
            len(held),
            len({p.user_id for p in held}),
            min(p.created_at for p in held),
            max(p.created_at for p in held),
            *counts,
            (200 * counts[0] + decided) // (2 * decided) if decided else None,
        )
    rows = jobs.conversation_sentiment(spark, base).collect()
    assert expected
    assert len(rows) == len(expected)
    assert {row[0]: tuple(row)[1:] for row in rows} == expected
