import gc
import os
import weakref

from parityflow.llm.kept import give_back, kept, let_go


class Large:
    def __init__(self, name):
        self.name = name
        self.others = sum(ref() is not None for ref in made)
        made.append(weakref.ref(self))


made = []


def test_one_value_is_kept_and_gone_before_the_next_is_made():
    first = kept(Large, "a")
    assert kept(Large, "a") is first
    del first
    gc.collect()
    assert kept(Large, "b").others == 0
    assert kept(Large, "a").others == 0
    assert len(made) == 3


def test_a_value_is_gone_once_let_go():
    value = weakref.ref(kept(Large, "c"))
    let_go()
    gc.collect()
    assert value() is None


def used_mb():
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_freed_memory_goes_back_to_the_system():
    values = [bytes(1000) for _ in range(200_000)]
    # What stays lies between what is freed.
    values = values[::500]
    before = used_mb()
    give_back()
    assert before - used_mb() > 100
    assert len(values) == 400
