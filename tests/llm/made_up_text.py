import random


def prose(seed: int, n: int) -> str:
    """``n`` made-up words that the seed picks."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioubcdlmnrst") for _ in range(draw.randint(2, 9))) for _ in range(n))
