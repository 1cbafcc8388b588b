import numpy as np

from cauce.llm.suffixes import sort_suffixes


def test_order_equals_that_of_plain_sorting():
    rng = np.random.default_rng(3)
    for trial in range(60):
        part = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(210, 700)).astype(np.uint8)
        data = np.tile(part[:rng.integers(1, 60)], 40) if trial % 2 else np.concatenate([part, part[:150], part])
        data = np.append(data, np.zeros(210, np.uint8))
        data[rng.integers(0, len(data), 3)] = 255
        starts = rng.permutation(len(data) - 200)[:300]
        order, same = sort_suffixes(data, starts, 200)
        found = [data[s:s + 200].tobytes() for s in order]
        assert sorted(order) == sorted(starts)
        assert found == sorted(found)
        assert same.tolist() == [False] + [a == b for a, b in zip(found, found[1:], strict=False)]
