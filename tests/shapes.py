"""Brute-force reference geometry in exact arithmetic, used to verify polygon repair."""

from fractions import Fraction
from itertools import combinations, groupby, pairwise


def get_ring_edges(ring):
    """Close the ring and return its edges, excluding zero-length ones."""
    vertices = [tuple(map(Fraction, vertex[:2])) for vertex in ring]
    return list(pairwise(vertex for vertex, _ in groupby([*vertices, *vertices[:1]])))


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def is_on_edge(point, edge):
    return cross_product(*edge, point) == 0 and min(edge) <= point <= max(edge)


def cross(e1, e2):
    return (
        cross_product(*e1, e2[0]) * cross_product(*e1, e2[1]) < 0
        and cross_product(*e2, e1[0]) * cross_product(*e2, e1[1]) < 0
    )


def touches_itself(ring):
    edges = get_ring_edges(ring)
    for (i, e1), (j, e2) in combinations(enumerate(edges), 2):
        shared_points = {point for point in e1 if is_on_edge(point, e2)} | {
            point for point in e2 if is_on_edge(point, e1)
        }
        if cross(e1, e2) or len(shared_points) > (j - i in (1, len(edges) - 1)):
            return True
    return False


def decompose_into_trapezoids(polygons):
    """Yield the area and enclosing ``(polygon, ring)`` indices of each trapezoid. No edge crosses a trapezoid."""
    edges = [
        (edge, (p, r))
        for p, polygon in enumerate(polygons)
        for r, ring in enumerate(polygon)
        for edge in get_ring_edges(ring)
    ]
    y_levels = {y for edge, _ in edges for _, y in edge}
    for (e1, _), (e2, _) in combinations(edges, 2):
        if cross(e1, e2):
            y_levels.add(
                e2[0][1]
                + (e2[1][1] - e2[0][1])
                * cross_product(*e1, e2[0])
                / (cross_product(*e1, e2[0]) - cross_product(*e1, e2[1]))
            )
    for south, north in pairwise(sorted(y_levels)):
        y, enclosing_rings = (south + north) / 2, set()
        crossings = [
            (a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]), ring)
            for (a, b), ring in edges
            if (a[1] < y) != (b[1] < y)
        ]
        for (west, ring), (east, _) in pairwise(sorted(crossings)):
            enclosing_rings = enclosing_rings ^ {ring}
            if east > west:
                yield (east - west) * (north - south), enclosing_rings


def surface_area(polygons):
    def is_interior(enclosing_rings):
        return any(
            {r for q, r in enclosing_rings if q == p} == {0} for p, _ in enclosing_rings
        )

    return float(
        sum(
            area
            for area, enclosing_rings in decompose_into_trapezoids(polygons)
            if is_interior(enclosing_rings)
        )
    )


def classify_geometry_error(polygons):
    rings = [ring for polygon in polygons or [] for ring in polygon if ring]
    if not rings:
        return "empty"
    if not all(
        abs(lon) <= 180 and abs(lat) <= 90 for ring in rings for lon, lat in ring
    ):
        return "off_globe"
    if any(ring[0] != ring[-1] for ring in rings):
        return "open_ring"
    if any(map(touches_itself, rings)):
        return "self_contact"
    has_hole_outside_shell = len(rings) > 1 and any(
        (p, 0) not in enclosing_rings
        for _, enclosing_rings in decompose_into_trapezoids(polygons)
        for p, _ in enclosing_rings
    )
    return "stray_hole" if has_hole_outside_shell else "none"


def signed_area(ring):
    return float(sum(a[0] * b[1] - b[0] * a[1] for a, b in get_ring_edges(ring)) / 2)
