"""Small input tables built by the tests (all values are made up for the tests)."""

from pyspark.sql import SparkSession

from carbonledger.schemas import INPUT_SCHEMAS
from carbonledger.sources.tables import Inputs

SITES = [
    ("BERLIN", "Berlin", "Allemagne", "Europe/Berlin", "de"),
    ("LONDON", "London", "England", "Europe/London", "en"),
    ("LOSANGELES", "Los Angeles", "USA", "America/Los_Angeles", "en"),
    ("NEWYORK", "New-York", "USA", "America/New_York", "en"),
    ("PARIS", "Paris", "France", "Europe/Paris", "fr"),
    ("SHANGHAI", "Shanghai", "China", "Asia/Shanghai", "en"),
]
LABELS = [
    ("purpose", "Conference", "Conférence"), ("purpose", "Konferenz", "Conférence"),
    ("purpose", "Conférence", "Conférence"), ("purpose", "Conférence", "Conférence"),
    ("role", "Data Engineer", "Ingénieur Data"), ("role", "Ingénieur Data", "Ingénieur Data"),
    ("role", "Cadre", "Cadre"),
]
COORDS = [
    (1, "Paris", 48.8566, 2.3522), (2, "London", 51.5074, -0.1278), (3, "Compiègne", 49.4179, 2.8261),
    (4, "Berlin", 52.52, 13.405), (5, "Nowhere", None, 10.0), (6, "Paris", 0.0, 0.0),
]
ROUTES = [(1, "Paris", "London", 343.9), (2, "London", "Paris", 999.0), (3, "Compiègne", "Paris", 72.6)]


def trip_row(id_mission, date_mission, source_file, transport="Avion", origin="Paris",
             destination="London", round_trip="oui", purpose="Conference", person="KeyPers_Paris_1",
             name="A"):
    return (id_mission, person, name, "B", date_mission, purpose, origin, "France", destination,
            "England", transport, round_trip, source_file)


def purchase_row(id_item, date_achat, source_file, type_="PC portable", modele="X",
                 person="KeyPers_Paris_1"):
    return (id_item, person, "A", "B", date_achat, type_, modele, source_file)


def make_inputs(spark: SparkSession, trips=(), purchases=(), roster=(), catalogue=(),
                coords=COORDS, routes=ROUTES, sites=SITES, labels=LABELS) -> Inputs:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), INPUT_SCHEMAS[name])

    return Inputs.from_frames(
        spark,
        trip_feed=frame("trip_feed", trips), purchase_feed=frame("purchase_feed", purchases),
        staff_roster=frame("staff_roster", roster), impact_catalogue=frame("impact_catalogue", catalogue),
        city_coordinates=frame("city_coordinates", coords), known_routes=frame("known_routes", routes),
        office_sites=frame("office_sites", sites), label_map=frame("label_map", labels))


def paris_file(day: str, feed: str = "MISSION") -> str:
    if feed == "MISSION":
        return f"feeds/PARIS/MISSION/MISSION_{day}.txt"
    return f"feeds/PARIS/INFORMATIQUE/MATERIEL_INFORMATIQUE_{day}.txt"
