"""Brute-force DuckDB reference SQL for testing the k-NN and class weight jobs on small tables."""

from riskframe.schema import FEATURES

_SQUARED_DISTANCE = " + ".join(
    f"(own.{name}::DOUBLE - other.{name}) ** 2" for name in FEATURES
)


def _neighbours(k: int, join_condition: str = "true") -> str:
    return f"""
    SELECT own.sample_id, own.risk_level, other.sample_id AS neighbour_id,
        sqrt({_SQUARED_DISTANCE}) AS distance, own.risk_level = other.risk_level AS same_level,
        row_number() OVER (
            PARTITION BY own.sample_id ORDER BY distance, other.sample_id)::INTEGER AS neighbour_no
    FROM training_samples own JOIN training_samples other
        ON own.sample_id <> other.sample_id AND {join_condition}
    QUALIFY neighbour_no <= {k}"""


NEAREST_NEIGHBOURS = f"""
SELECT sample_id, neighbour_no, neighbour_id, distance, same_level FROM ({_neighbours(3)})
"""

SAME_CLASS_NEIGHBOURS = f"""
SELECT sample_id, neighbour_no, neighbour_id, distance, risk_level
FROM ({_neighbours(5, "own.risk_level = other.risk_level")})
WHERE risk_level IN (
    SELECT risk_level FROM training_samples GROUP BY risk_level
    QUALIFY count(*) < max(count(*)) OVER ())
"""

CLEAN_SAMPLES = f"""
SELECT * FROM training_samples
WHERE sample_id NOT IN (SELECT sample_id FROM ({NEAREST_NEIGHBOURS}) WHERE NOT same_level)
"""

CLASS_WEIGHTS = """
SELECT sample_id, risk_level, count(*) OVER (PARTITION BY risk_level) AS class_size,
    count(*) OVER () / (count(DISTINCT risk_level) OVER () * class_size) AS weight
FROM training_samples
"""
