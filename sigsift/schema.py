"""Constants shared by all jobs: event columns, learners and feature selection methods."""

EVENT_ID = "event_id"
EVENT_TYPE = "event_type"
LABEL = "is_signal"

# Meson pairs are signal, quark pairs are background.
SIGNAL_TYPES = (0, 1)
BACKGROUND_TYPES = (2, 3, 4, 5)

# Features in column order. The order determines which of two correlated features is kept during pruning.
FEATURES = (
    "fw_ratio",
    "thrust_cand",
    "thrust_rest",
    "cos_thrust",
    "cos_beam",
    "sphericity",
    "aplanarity",
    "oblateness",
    "broadening",
    "fw_ratio_alt",
    "visible_energy",
    "trans_energy",
    "miss_mass2",
    "miss_momentum",
    "delta_e",
    "delta_m",
    "neutral_share",
    *(f"mom_{number:02d}" for number in range(1, 15)),
    *(f"cone_{number:02d}" for number in range(1, 17)),
    "dz",
    "dz_err",
    "vtx_chi2",
    "flight_len",
    "tag_q",
    "n_tracks",
    "n_photons",
    "n_kaons",
    "n_leptons",
    "net_charge",
    "azimuth",
    "field_strength",
)

BOOSTED_LEARNERS = ("boosted_depthwise", "boosted_stochastic", "boosted_leafwise")
LEARNERS = ("decision_tree", "random_forest", *BOOSTED_LEARNERS)

BASELINE_METHOD = "all_features"
SELECTION_METHODS = (
    "elimination",
    "shap",
    "permutation",
    "mutual_info",
    "from_model",
    "correlation",
)

DEFAULT_SEED = 42
