"""Column names and codes shared across jobs."""

# Daily measures used in the analysis: rain, temperature, wind, humidity, storm and mist
# flags, evapotranspiration, and the times of the daily extremes.
MEASURES = tuple(
    """rr drr tn htn tx htx tm tmnx tnsol tn50 tampli tntxm ffm fxi dxi hxi fxy dxy hxy fxi3s hxi3s
    un hun ux hux dhumi40 dhumi80 tsvm um orag brume etpmon etpgrille""".split()
)

# Measures reported by stations but not used by any job.
UNUSED_MEASURES = tuple(
    """dg pmerm pmermin ff2m fxi2 dxi2 hxi2 dxi3s dhumec inst glot dift dirt sigma infrart uv
    uv_indicex nb300 ba300 neig brou gresil grele rosee verglas solneige gelee fumee eclair
    tmermax tmermin hneigef neigetotx neigetot06""".split()
)

QUALITY_FLAGS = tuple(f"q{measure}" for measure in MEASURES + UNUSED_MEASURES)

# Rainfall, minimum and maximum temperature, mean wind speed and mean humidity.
CORE_MEASURES = ("rr", "tn", "tx", "ffm", "um")

# Measures with monthly and yearly centred moving averages, and the window sizes in readings.
AVERAGED_MEASURES = ("rr", "etpmon", "ffm", "tn")
MOVING_AVERAGE_WINDOWS = (31, 365)
MOVING_AVERAGE_COLUMNS = tuple(
    f"{name}_avg_{width}"
    for name in AVERAGED_MEASURES
    for width in MOVING_AVERAGE_WINDOWS
)

# Fire register columns other than the fire number.
FIRE_DETAIL_COLUMNS = tuple(
    "annee departement code_insee nom_commune date_alerte surface_m2 nature commentaire".split()
)

TOWN_KEY = ("dep", "ville")
TOWN_DAY_KEY = (*TOWN_KEY, "obs_date")
TOWN_ROW_COLUMNS = ("row_id", *TOWN_DAY_KEY)
DAY_ORDER = ("obs_date", "row_id")
COORDINATES = ("latitude", "longitude")

# Weather data uses one department code for Corsica; fire and commune data use two.
CORSICA_CODE = "20"
CORSICA_DEPARTMENTS = ("2A", "2B")
