"""Rink geometry, in feet from centre ice."""

GOAL_LINE_X = 89


def distance(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def angle_to_goal(x: str, y: str, goal_x: str) -> str:
    """Return the signed angle from the goal's axis in degrees, in [-90, 90] even behind the net; null at the goal."""
    return f"""case
        when {x} != {goal_x} then degrees(atan({y} / ({goal_x} - {x})))
        when {x} = {goal_x} and {y} != 0 then 90 * sign({y}) end"""


def nearest_goal_distance(x: str, y: str) -> str:
    """Return the distance to the nearest goal, for shots whose direction of attack is unknown."""
    return distance(f"{GOAL_LINE_X} - abs({x})", y)
