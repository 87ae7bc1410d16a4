"""Delivered ';'-separated files read back into the raw-table shape (files made up for the test)."""

from carbonledger.operators.cleaning import read_trips
from carbonledger.plans.folder_load import load_folder
from carbonledger.plans.warehouse import TABLES, Warehouse
from carbonledger.session import scratch_path
from carbonledger.sources.feeds import delivered_records, read_delivered
from carbonledger.streaming import text_files
from tests.helpers import make_inputs

HEADER = ("ID_MISSION;ID_PERSONNEL;NOM_PERSONNEL;PRENOM_PERSONNEL;DATE_MISSION;TYPE_MISSION;"
          "VILLE_DEPART;PAYS_DEPART;VILLE_DESTINATION;PAYS_DESTINATION;TRANSPORT;ALLER_RETOUR\n")


def test_read_trip_files(spark, tmp_path):
    root = tmp_path / "feeds"
    day1 = root / "PARIS" / "MISSION"
    day1.mkdir(parents=True)
    (day1 / "MISSION_20240507.txt").write_text(
        HEADER
        + "P_1;KeyPers_Paris_1;Nom, avec virgule;B;2024-05-07 10:00:00;Conference;Paris;France;London ;England;Avion;oui\n"
        + "P_2;KeyPers_Paris_2;A;B;07/05/2024 10:00;Konferenz;Paris;France;Berlin;Allemagne;Train;non\n",
        encoding="utf-8")
    (day1 / "MISSION_20240601.txt").write_text(
        HEADER + "P_3;KeyPers_Paris_3;A;B; ;Formation;Paris;France;Lyon;France;Train;oui\n", encoding="utf-8")
    la = root / "LOSANGELES" / "MISSION"
    la.mkdir(parents=True)
    (la / "MISSION_20240531.txt").write_text(
        HEADER + "LA_1;KeyPers_LA_1;A;B;2024-05-31 20:00:00;Conference;Los Angeles;USA;Paris;France;Avion;oui\n",
        encoding="utf-8")

    raw = read_delivered(spark, str(root), "trip_feed")
    rows = {r.id_mission: r for r in raw.collect()}
    assert set(rows) == {"P_1", "P_2", "P_3", "LA_1"}
    assert rows["P_1"].nom_personnel == "Nom, avec virgule"
    assert rows["P_1"].ville_destination == "London "
    assert rows["P_3"].date_mission == " "
    assert rows["LA_1"].source_file == "feeds/LOSANGELES/MISSION/MISSION_20240531.txt"

    window = read_delivered(spark, str(root), "trip_feed", "2024-05-07", "2024-05-31")
    assert sorted(r.id_mission for r in window.collect()) == ["LA_1", "P_1", "P_2"]

    read = read_trips(make_inputs(spark, trips=[tuple(r) for r in raw.collect()]))
    chosen = {r.id_mission: r for r in read.chosen.collect()}
    assert set(chosen) == {"P_1", "LA_1"}
    assert str(chosen["LA_1"].paris_date) == "2024-06-01"


def deliver(root):
    """Files made up for the test: quoted fields, corrupt and blank lines, a repeated line, a name that is no delivery."""
    trip = "P_{};KeyPers_Paris_1;{};B;{};Conference;Paris;France;London;England;Avion;oui\n"
    good = trip.format(1, '"Le ""Grand""; Luc"', "2024-05-07 10:00:00")
    files = {
        "01/PARIS/MISSION/MISSION_20240507.txt": HEADER + good + good + "\n  \n" + trip.format(2, "", "bad") + "P_3;cut\n"
        + good.strip() + ";more\n" + ";" + good.split(";", 1)[1],
        "01/PARIS/MISSION/MISSION_20240507_bis.txt": HEADER + good,
        "02/PARIS/INFORMATIQUE/MATERIEL_INFORMATIQUE_20240508.txt":
            "ID_MATERIELINFO;ID_PERSONNEL;NOM_PERSONNEL;PRENOM_PERSONNEL;DATE_ACHAT;TYPE;MODELE\n"
            "I_1;KeyPers_Paris_1;A;B;2024-05-08 10:00:00;Ecran;X\n",
        "01/PARIS/PERSONNEL_PARIS.txt": "ID_PERSONNEL;NOM_PERSONNEL;PRENOM_PERSONNEL;FONCTION_PERSONNEL;DT_NAISS\n"
                                        "KeyPers_Paris_1;A;B;Cadre;1980-01-01\nKeyPers_Paris_1;A;B;;\nKeyPers_Paris_2\n",
    }
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def test_fields_and_corrupt_lines(spark, tmp_path):
    deliver(tmp_path / "inbox")
    rows = delivered_records(spark, str(tmp_path / "inbox")).collect()
    sound = [r for r in rows if r.corrupt_line is None]
    assert sorted(r.id_mission or r.id_materielinfo for r in sound) == ["I_1", "P_1", "P_1", "P_2"]
    assert {r.nom_personnel for r in sound} == {'Le "Grand"; Luc', None, "A"}
    corrupt = [r for r in rows if r.corrupt_line is not None]
    assert len(corrupt) == 3 and "P_3;cut" in {r.corrupt_line for r in corrupt}
    assert all(r.id_mission is None and r.id_personnel is None for r in corrupt)
    assert {r.source_file for r in corrupt} == {"inbox/01/PARIS/MISSION/MISSION_20240507.txt"}


def test_folder_load_accounts_for_every_line(spark, tmp_path):
    deliver(tmp_path / "inbox")
    lookups = make_inputs(spark, catalogue=[(1, "Ecran", "X", 300.0)])
    store = Warehouse(spark, scratch_path(spark, "test-folder"))
    expected = {("trip", "corrupt"): 3, ("trip", "rejected"): 1, ("trip", "duplicate"): 1, ("trip", "loaded"): 1,
                ("purchase", "loaded"): 1, ("roster", "corrupt"): 1, ("roster", "duplicate"): 1, ("roster", "loaded"): 1}
    sizes = []
    for _ in range(2):
        result = load_folder(lookups, store, str(tmp_path / "inbox")).collect()
        assert {(r.feed, r.outcome): r.row_count for r in result} == expected
        sizes.append([store.read(name).count() for name in (*TABLES, "corrupt_lines")])
    assert sizes[0] == sizes[1] and sizes[0][-1] == 4


def test_prefixed_folders_below_a_folder_with_spaces(spark, tmp_path):
    root = tmp_path / "my data+50%"
    office = root / "CO_2_PARIS" / "CO_2_PARIS_MISSION"
    office.mkdir(parents=True)
    line = "P_1;KeyPers_Paris_1;A;B;2024-05-07 10:00:00;Conference;Paris;France;London;England;Avion;oui\n"
    (office / "MISSION_20240507.txt").write_text(HEADER + line, encoding="utf-8")
    (office / "MISSION_20249999.txt").write_text(line, encoding="utf-8")
    (office.parent / "PERSONNEL_PARIS.txt").write_text("KeyPers_Paris_1;A;B;Cadre;1980-01-01\n", encoding="utf-8")
    rows = read_delivered(spark, str(root), "trip_feed", prefix="CO_2").collect()
    folder = "my data+50%/PARIS"
    assert {r.source_file for r in rows} == {f"{folder}/MISSION/MISSION_20240507.txt", f"{folder}/MISSION/MISSION_20249999.txt"}
    assert read_delivered(spark, str(root), "staff_roster", prefix="CO_2").first().source_file == f"{folder}/PERSONNEL_PARIS.txt"
    assert read_delivered(spark, str(root), "trip_feed").count() == 0


def test_stream_of_text_files_accounts_for_every_line(spark, tmp_path):
    deliver(tmp_path / "inbox")
    lookups = make_inputs(spark, catalogue=[(1, "Ecran", "X", 300.0)])
    root = scratch_path(spark, "test-text-stream")
    store = Warehouse(spark, f"{root}/warehouse")

    def run():
        text_files.start_file_stream(lookups, store, str(tmp_path / "inbox"), f"{root}/checkpoint").awaitTermination()
        return {(str(r.file_date), r.feed, r.outcome): r.row_count for r in text_files.outcomes(store).collect()}

    first = {("2024-05-07", "trip", "corrupt"): 3, ("2024-05-07", "trip", "rejected"): 1, ("2024-05-07", "trip", "duplicate"): 1,
             ("2024-05-07", "trip", "loaded"): 1, ("2024-05-08", "purchase", "loaded"): 1}
    assert run() == first
    # A later day sends the trip again and brings a new one; the stream goes on from its checkpoint.
    line = "P_{};KeyPers_Paris_1;A;B;2024-05-09 10:00:00;Conference;Paris;France;Berlin;Allemagne;{};oui\n"
    (tmp_path / "inbox/01/PARIS/MISSION/MISSION_20240509.txt").write_text(line.format(1, "Avion") + line.format(9, "?"), encoding="utf-8")
    expected = first | {("2024-05-09", "trip", "duplicate"): 1, ("2024-05-09", "trip", "unscored"): 1}
    assert run() == expected
    text = spark.read.text(str(tmp_path / "inbox"), recursiveFileLookup=True).select("value", "_metadata.file_path")
    text_files.load_batch(text.filter("file_path LIKE '%20240509%'"), lookups, store, str(tmp_path / "inbox"))  # a replay
    assert run() == expected and store.read("trip_facts").count() == 2 and store.read("trip_dimension").first().ville_destination == "London"
