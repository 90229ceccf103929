from collections import defaultdict

from catalogframes.llm.mixing import mix_sources, take_mix


def test_sources_come_near_their_targets(docs, rows):
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    taken, size, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        longest[r.source] = max(longest[r.source], r.size)
        target[r.source] = r.target
        assert r.source_size == sum(x.size for x in found if x.source == r.source)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    for s in target:
        assert target[s] <= 2 * size[s] + 1e-6
        assert abs(taken[s] - target[s]) <= longest[s]
    free = [s for s in target if target[s] < 2 * size[s] - 1e-6]
    weight = dict(zip(sorted(target, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    assert len({round(target[s] / weight[s], 3) for s in free}) <= 1


def test_reruns_agree_and_rows_repeat_as_often_as_taken(docs):
    first = sorted(map(str, mix_sources(docs).collect()))
    assert first == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    wanted = sum(r.copies for r in mix_sources(docs).collect())
    assert take_mix(docs).count() == wanted


def test_no_documents(no_docs):
    assert take_mix(no_docs).count() == 0
