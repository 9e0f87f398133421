import random

from shoplens.llm.suffixes import suffix_order


def test_order_equals_sorting_the_suffixes():
    rng = random.Random(8)
    for _ in range(3000):
        s = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 24))]
        assert suffix_order(s) == sorted(range(len(s)), key=lambda i: s[i:]), s
