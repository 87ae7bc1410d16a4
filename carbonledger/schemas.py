"""Declared schemas of the raw inputs and the warehouse tables.

Feed and roster columns are text exactly as delivered (no trimming, no
parsing); typing happens in the cleaning operators so that a bad value
rejects one row instead of failing a whole file.
"""

from pyspark.sql import types as T

S = T.StringType()

TRIP_FEED_COLUMNS = [
    "id_mission", "id_personnel", "nom_personnel", "prenom_personnel", "date_mission",
    "type_mission", "ville_depart", "pays_depart", "ville_destination", "pays_destination",
    "transport", "aller_retour",
]
PURCHASE_FEED_COLUMNS = [
    "id_materielinfo", "id_personnel", "nom_personnel", "prenom_personnel", "date_achat",
    "type", "modele",
]
ROSTER_COLUMNS = ["id_personnel", "nom_personnel", "prenom_personnel", "fonction_personnel", "dt_naiss"]


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


# Raw tables: the delivered columns plus the file each row came from.
TRIP_FEED = _strings(TRIP_FEED_COLUMNS + ["source_file"])
PURCHASE_FEED = _strings(PURCHASE_FEED_COLUMNS + ["source_file"])
STAFF_ROSTER = _strings(ROSTER_COLUMNS + ["source_file"])

# Delivered text files carry the same columns upper-cased, without source_file.
TRIP_FILE = _strings([c.upper() for c in TRIP_FEED_COLUMNS])
PURCHASE_FILE = _strings([c.upper() for c in PURCHASE_FEED_COLUMNS])
ROSTER_FILE = _strings([c.upper() for c in ROSTER_COLUMNS])

IMPACT_CATALOGUE = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("type", S, False),
    T.StructField("modele", S, False),
    T.StructField("impact", T.DoubleType(), False),
])
CITY_COORDINATES = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("city", S, False),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])
KNOWN_ROUTES = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("departure", S, False),
    T.StructField("destination", S, False),
    T.StructField("distance_km", T.DoubleType(), False),
])
OFFICE_SITES = T.StructType([
    T.StructField("site_code", S, False),
    T.StructField("city", S, False),
    T.StructField("country", S, False),
    T.StructField("zone", S, False),
    T.StructField("language", S, False),
])
LABEL_MAP = T.StructType([
    T.StructField("kind", S, False),
    T.StructField("label", S, False),
    T.StructField("canonical", S, False),
])

INPUT_SCHEMAS = {
    "trip_feed": TRIP_FEED,
    "purchase_feed": PURCHASE_FEED,
    "staff_roster": STAFF_ROSTER,
    "impact_catalogue": IMPACT_CATALOGUE,
    "city_coordinates": CITY_COORDINATES,
    "known_routes": KNOWN_ROUTES,
    "office_sites": OFFICE_SITES,
    "label_map": LABEL_MAP,
}
