"""Small input tables covering edge cases. All names and damage data are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np

from sectionqc.schemas import MASK_CLASSES, REQUIRED_FILES, RECORD_FIELDS, RECORD_TYPES
from tests.support import INF, NAN
from tests.tiffs import build_ome_tiff

FOLDERS = [
    "output-AB12__01__0000000123__20240229__101010",
    "output-AB123__02__Section_1__20251301__000000__20250102",
    "output-ZZ9__03__Section_1__20250230__000000",
    "x__a_b__20250101__000000__20250202__111111",
    "a___b__20250101__000000",
    "x__A__20250101__000000_",
    "x__00000101__000000",
    "x__00010101__y",
    "x__A__20250101__000000\n",
    "x__٢٠٢٥٠١٠١__000000",
    "Hémi gauche, 'quoted' \"twice\" 100%",
    "🧠__🧠__15821010__120005",
    "no_transcripts",
    "mask_only",
]
PATHS = [f"/lab/output/{name}" for name in FOLDERS] + [f"/lab/AB12/{FOLDERS[2]}"]
BARCODES = [
    "0000000123",
    "123",
    "123.0",
    "Section_1",
    "a_b",
    "b",
    "",
    " ",
    "12345678901",
    FOLDERS[0],
]
PANELS = ["P1", "007", "p1 ", "NoSpecies", "Blank", "É1", "é1", ""]
SPECIES = ["mouse"] * 8 + ["human"] * 3 + ["Mouse", "mouse ", "ferret", "", None]
GENES = ["Vent1", "Vent2", "VENT1", "Aa", "Bb", "Cc", "aa", " Aa", "", None]
TEXTS = [
    "plain",
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "\\",
    "nan",
    "#é🧠",
    "*",
]

SUMMARIES = [
    "a,panel_design\n1,P1\n2,007\n",
    "\ufeff\r\n\r\npanel_design_id,a\r\n\r\n007,-1.50\r\n",
    'note,panel_design,panel_design\n"x,\n""y""",P1,007',
    "panel_design,panel_design_id\n,P1\n",
    '"panel_design",b\n"p1 ",1e5,surplus\nbroken"quote',
    "a,b,panel_design\n1.\n",
    "panel_design\n",
    'panel_design\n"open\nP1\n',
    'a"b,panel_design\n1,P1\n',
    'panel_design\n"P1"x\n',
    "panel_design,,\nP1\rx,.5,5\n",
    'panel_design,long\nP1,"' + 'remark "" , ' * 5000 + '"\n',
    "panel_design\nNoSpecies",
    "panel_design\né1",
    "panel_design\nP1",
    'panel_design\n""',
    "panel_design\nBlank",
    "",
    None,
]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 12, 25) + timedelta(hours=12 * rng.randrange(30))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_transcripts(rng: random.Random) -> list[dict]:
    def random_coordinate() -> float | None:
        typical_value = rng.randrange(-120, 200) / 4
        return rng.choice(
            [typical_value] * 24 + [-0.0, 10.0, -0.25, 0.25, NAN, INF, -INF, None, 1e9]
        )

    rows = [
        {
            "transcript_id": index - 5,
            "experiment_path": path,
            "feature_name": rng.choice(GENES[path_index % 3 :]),
            "is_gene": (
                None if path_index == 6 else rng.choice([True] * 8 + [False, None])
            ),
            "qv": rng.choice(
                [20.0, 30.0, 40.0] * 4 + [19.99, 0.0, -1.0, 41.0, NAN, INF, None]
            ),
            "x_um": random_coordinate(),
            "y_um": random_coordinate(),
            "z_um": rng.choice([1.5, 12.0, -3.0, NAN, INF, None]),
            "fov_name": rng.choice(["A", "A", "B", "C", "", None]),
        }
        for path_index, path in enumerate(PATHS)
        if not path.endswith(("no_transcripts", "mask_only"))
        for index in range([1500, 300, 400, 1, 3, 250, 20][path_index % 7])
    ]
    return _with_duplicates(rng, rows)


def _make_masks(rng: random.Random) -> list[dict]:
    tissue = ["transcripts"] * 3
    classes = [*MASK_CLASSES, None, "Damage", ""]
    rows = [
        {
            "experiment_path": path,
            "bin_x": x,
            "bin_y": y,
            "mask_class": (
                "background"
                if path_index == 1
                else rng.choice(tissue * path_index + classes)
            ),
        }
        for path_index, path in enumerate(PATHS)
        if path_index % 4 != 3
        for x in range(-4, 8)
        for y in range(-7, 5)
        if rng.random() < 0.9
    ]
    return _with_duplicates(rng, rows)


def _make_stain_tiles(rng: random.Random) -> list[dict]:
    def random_pixels(path_index: int) -> list[int | None] | None:
        levels = rng.choice([[0, 10, 20], [100, 101], [0, 60, 255], [30, 200], [60]])
        valid = [7] * 64 if path_index == 1 else rng.choices(levels, k=64)
        return rng.choice(
            [valid] * 8 + [None, [], valid[:63], [*valid, 1], [None, *valid[1:]]]
        )

    rows = [
        {
            "experiment_path": path,
            "tile_x": x,
            "tile_y": y,
            "z_plane": z,
            "pixels": random_pixels(path_index),
        }
        for path_index, path in enumerate(PATHS[:12])
        for x in range(-1, 2)
        for y in range(-1, 2)
        for z in rng.sample([0, 1, 2, 70], rng.randint(1, 3))
    ]
    tied_pixels = [0] * 16 + [10] * 32 + [20] * 16
    rows.append(
        {
            "experiment_path": "/tie",
            "tile_x": 0,
            "tile_y": 0,
            "z_plane": 0,
            "pixels": tied_pixels,
        }
    )
    return _with_duplicates(rng, rows)


def _files(rng: random.Random) -> list[dict]:
    folders = [*PATHS, "/other/1", "/other/2", "/other/3", ""]
    return [
        {
            "file_path": f"{folder}/{name}",
            "size_bytes": rng.choice([0] + [100] * 7),
            "modified_at": _random_timestamp(rng),
            "file_text": text if name == "metrics_summary.csv" else None,
        }
        for folder, text in zip(folders, SUMMARIES, strict=True)
        for name in (*REQUIRED_FILES, "xtranscripts.parquet", "Metrics_summary.csv")
        if name == "metrics_summary.csv" or rng.random() < 0.9
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    path_templates = ("{}", "./{}//", "/lab/output/{}/.", "sub/../{}")
    ids = [template.format(name) for name in FOLDERS for template in path_templates]
    ids += ["", "/", ".", "..", "//lab///AB12/" + FOLDERS[2]]
    rng.shuffle(ids)
    return [
        {
            "request_id": 3 * index - 20,
            "experiment_id": experiment_id,
            "barcode": rng.choice([None] * 9 + ["", "/abs/./x", "../up", "123"]),
            "species": rng.choice([None, "", "", "human", "Mouse"]),
            "gene_panel": rng.choice([None] * 8 + PANELS),
            "force_mask": rng.random() < 0.2,
            "run_pixel_classification": rng.random() < 0.7,
            "plot_figures": rng.random() < 0.8,
            "requested_at": _random_timestamp(rng),
        }
        for index, experiment_id in enumerate(ids)
    ]


def _make_record(rng: random.Random) -> dict:
    def random_number(type_name: str):
        if type_name == "long":
            return rng.choice([rng.randrange(1, 10**7)] * 4 + [0, -5, None])
        return rng.choice(
            [rng.lognormvariate(0, 2)] * 9 + [0.0, -0.0, 1245.0, -1.5, NAN, INF, None]
        )

    return {
        name: random_number(dtype.typeName()) for name, dtype in RECORD_TYPES.items()
    } | {
        "barcode": rng.choice([str(rng.randrange(150))] * 12 + BARCODES),
        "experiment_id": rng.choice([*FOLDERS, "", None]),
        "species": rng.choice(SPECIES),
        "instrument": rng.choice(["Ash", "Birch", "ash", "", None, "*"]),
        "gene_panel": rng.choice([*PANELS, None]),
        "imaging_date": rng.choice(
            [date(2024, rng.randint(1, 12), 9), date(2025, 1, 31), date.min, None]
        ),
        "qc_version": rng.choice(["0.7.2", "0.10.0"] * 5 + ["", None, *TEXTS]),
    }


def _make_tracker(rng: random.Random) -> list[dict]:
    records = [_make_record(rng) for _ in range(220)]
    records += [
        {"barcode": None},
        {"barcode": ""},
        {"barcode": "🧠"},
        {"barcode": "🧠"},
    ]
    records += [
        {"barcode": f"m{n}", "species": "macaque", "damage_percent": 0.1}
        for n in range(3)
    ]
    records += [{"species": "marmoset", "transcript_density_um2_per_gene": 0.5}]
    records = [*_with_duplicates(rng, records), records[0]]
    return [
        {"tracker_seq": 7 * index - 100, **record}
        for index, record in enumerate(records)
    ]


def _make_results(rng: random.Random) -> list[dict]:
    rows = [
        {"run_seq": n - 9, "finished_at": _random_timestamp(rng), **_make_record(rng)}
        for n in range(200)
    ]
    return _with_duplicates(rng, rows)


def _make_edits(rng: random.Random) -> list[dict]:
    fields = [
        "species",
        "n_genes",
        "damage_percent",
        "imaging_date",
        "barcode",
        "tracker_seq",
        "Species",
        "",
    ]
    values = [
        "007",
        "1" * 19,
        "-1.5",
        "1e3",
        "5.",
        " 5",
        "5\n",
        "٥",
        "2024-02-29",
        "2023-02-29",
    ]
    values += ["0000-01-01", "0001-01-01", "2024-1-1", "NaN", "", None]
    values_by_field = {
        "project": ["lantern", "lantern", "Lantern", None],
        "review": ["pass", "fail", "FAIL"],
    }
    rows = [
        {
            "edit_seq": index - 3,
            "edited_at": _random_timestamp(rng),
            "barcode": rng.choice([str(rng.randrange(170))] * 20 + BARCODES),
            "field_name": (
                field := rng.choice([*fields, *values_by_field, *values_by_field])
            ),
            "new_value": rng.choice(values_by_field.get(field, values)),
        }
        for index in range(900)
    ]
    return _with_duplicates(rng, rows)


def _make_csv_lines(rng: random.Random) -> list[dict]:
    values_by_field = {
        "barcode": ["007", '"a,""b"""', " x ", "nan", '"nan"', '""', 'a"b', '"open'],
        "n_genes": ["80", "80.0", "", "nan", '"9"', "9" * 18, "80.00", "-1", "1" * 19],
        "damage_percent": [
            "1.5",
            "-.5",
            "+5.",
            "1E-3",
            "",
            "1e999",
            "inf",
            "NaN",
            " 1",
            "1d",
        ],
        "imaging_date": [
            "2024-02-29",
            "0001-01-01",
            "",
            "nan",
            "2023-02-29",
            "0000-01-01",
        ],
    }
    headers = {
        "plain": "barcode,n_genes,damage_percent,imaging_date",
        "shuffled": 'imaging_date,"barcode",extra,n_genes,n_genes',
        "full": ",".join(RECORD_FIELDS),
        "no barcode": "Barcode,n_genes",
        "broken": 'barcode,"n_genes',
        "blank": "",
    }
    rows = [{"file_name": "headless", "line_no": 2, "line_text": "barcode"}]
    for file_name, header in headers.items():
        names = header.replace('"', "").split(",")
        lines = [header, "", header, ",", "only", "a,b" + "," * 30]
        lines += [
            ",".join(rng.choice(values_by_field.get(name, [""])) for name in names)
            for _ in range(70)
        ]
        rows += [
            {"file_name": file_name, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, start=1)
        ]
    return rows


def _make_images() -> list[dict]:
    planes = np.random.default_rng(0).integers(0, 90, (2, 20, 30), np.uint8)
    valid_tiff = build_ome_tiff(
        planes, ome='<Pixels SizeZ="2" PhysicalSizeX="4" PhysicalSizeY="7"/>'
    )
    contents = [valid_tiff, valid_tiff[:-9], valid_tiff, None, valid_tiff]
    return [
        {"file_path": f"{folder}/morphology.ome.tif", "content": content}
        for folder, content in zip(FOLDERS, contents)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    panels = {
        "P1": "mouse",
        "007": "human",
        "NoSpecies": None,
        "Blank": "",
        "É1": "mouse",
        "": "human",
    }
    instruments = [("AB12", 2, "Ash"), ("AB123", 1, "Birch"), ("ZZ9", 3, "Cèdre")]
    return {
        "transcripts": _make_transcripts(rng),
        "mask_bins": _make_masks(rng),
        "stain_tiles": _make_stain_tiles(rng),
        "stain_files": _make_images(),
        "bundle_files": _files(rng),
        "run_requests": _make_requests(rng),
        "qc_tracker": _make_tracker(rng),
        "qc_results": _make_results(rng),
        "tracker_edits": _make_edits(rng),
        "tracker_csv_lines": _make_csv_lines(rng),
        "panels": [
            {"panel": panel, "species": species} for panel, species in panels.items()
        ],
        "instruments": [
            dict(zip(("serial_no", "lookup_order", "nickname"), row))
            for row in instruments
        ],
        "qc_config": [
            {
                "setting": "ventricle_genes_list",
                "value_json": '["Vent1", "Vent2", "Vent1", "it\'s"]',
            },
            {
                "setting": "title_dict",
                "value_json": '{"damage_percent": "Torn \\u00b5 (%)"}',
            },
        ],
    }
