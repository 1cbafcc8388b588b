"""Defaults for the Lima water-outage domain.

Every constant that a caller may want to change for another city or feed lives
here, so operators take them as keyword arguments with these defaults.
"""

from __future__ import annotations

# Offset of Lima wall clock from UTC, in hours. Peru keeps no daylight saving.
LOCAL_UTC_OFFSET_HOURS = 5

# State and kinds as the feed spells them.
STATE_INTERRUPTED = "SERVICIO INTERRUMPIDO"
KIND_UNPLANNED = "IMPREVISTA"
KIND_PLANNED = "PROGRAMADA"

# Departments of the Lima region, as folded keys.
REGION_DEPARTMENTS = ("LIMA", "CALLAO")

# Province spellings that providers get wrong, mapped to the right folded key.
PROVINCE_ALIASES = {"LIM": "LIMA", "VILLA EL SALVADOR": "LIMA"}

# Service-area box: latitude and longitude bounds, inclusive.
COVERAGE_LAT = (-13.6, -10.2)
COVERAGE_LON = (-77.9, -76.0)

# Map anchor used when a request has no point and no district anchor (central Lima).
DEFAULT_ANCHOR = (-12.0464, -77.0428)

# Fuzzy cutoff for typed place names.
NAME_CUTOFF = 0.75

# Official hotline and the reply texts that the audit appends or substitutes.
HOTLINE = "1899"
CLOSING = f"Para mas informacion, comunicate al {HOTLINE}."
BLOCKED_NO_EVIDENCE = (
    "Falta ubicar tu caso. Escribe el distrito o marca el punto en el mapa y consulto los "
    f"partes de la zona.\n\n{CLOSING}"
)
BLOCKED_PHONE = (
    "Retire esta respuesta porque citaba un telefono ajeno a la central. "
    f"Repite tu consulta, por favor.\n\n{CLOSING}"
)
PRIORITY_NOTICE = (
    f"\n\nAtencion prioritaria: la central {HOTLINE} anota con urgencia los pedidos de quienes "
    "no pueden quedarse sin agua."
)
DATES_NOTE = (
    f"\n\n_Hay horarios aqui que no constan en los partes; la central {HOTLINE} da los vigentes._"
)

# Layer colours of the status map: unplanned active, planned in progress, upcoming.
LAYER_COLOURS = {
    "unplanned_active": "#d7191c",
    "planned_in_progress": "#e6550d",
    "upcoming_in_month": "#fdae61",
}

# Timezone canary: a control outage whose local start is known.
CANARY_DISTRICT = "CERRO AZUL"
CANARY_DATE = "2026-07-17"
CANARY_EXPECTED = "06:00"

# Snapshot retention of the refresh job.
KEEP_SNAPSHOTS = 30

# Grid of the district unions: cell edge in degrees.
GRID_CELL = 0.02

# Points meet polygons in tiles of this size in degrees; a tile with more of either than
# MOST_IN_TILE is dealt to several tasks.
POINT_TILE = 0.05
MOST_IN_TILE = 20_000

# District anchors: a grid cell holding more shapes of one district than this is
# split into CELL_SPLIT x CELL_SPLIT sub-cells before its union is computed.
MAX_CELL_SHAPES = 64
CELL_SPLIT = 8
