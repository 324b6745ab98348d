"""SQL expressions for coordinates (degrees in EPSG:4326) and distances (metres)."""

# The equatorial radius of WGS 84, and the precision of published radii and centres.
EARTH_RADIUS_M = 6378137.0
RADIUS_STEP_M = 100
COORDINATE_DECIMALS = 5


def finite(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Return true for in-range coordinates except the (0, 0) placeholder, else false or null."""
    return (
        f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180"
        f" AND ({latitude} != 0 OR {longitude} != 0))"
    )


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the great-circle distance, or null if any coordinate is null or not finite."""
    term = (
        f"(pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"
    )
    # Guard against null and NaN: least() skips them and would yield the antipodal distance.
    return f"IF({term} < 2, {2 * EARTH_RADIUS_M}D * asin(sqrt(least(abs({term}), 1))), NULL)"


def uncertainty_radius(west: str, east: str, north: str, south: str) -> str:
    """Round the largest distance up to a multiple of 100 m; null if all are zero or any is null."""
    steps = f"ceil(greatest({west}, {east}, {north}, {south}) / {RADIUS_STEP_M})"
    return (
        f"IF({west} + {east} + {north} + {south} > 0, {steps} * {RADIUS_STEP_M}, NULL)"
    )


def published_coordinate(degrees: str) -> str:
    """Round a coordinate to five decimals, half to even; null if it is not finite."""
    return f"bround({finite(degrees)}, {COORDINATE_DECIMALS})"


def coordinate_text(degrees: str) -> str:
    """Format as a plain decimal: ``47`` and ``0.00007``, not a cast's ``47.0`` and ``7.0E-5``."""
    return f"format_number({degrees} + 0D, '0.{'#' * COORDINATE_DECIMALS}')"
