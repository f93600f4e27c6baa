"""Per-product (tenant) settings.

One pipeline serves every product; the differences between products are
fields of a frozen ``TenantConfig`` rather than copies of the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from .spec import SPECS, FeatureSpec


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings: impurity, depth and size; subsets and bins are fixed."""

    impurity: str
    max_depth: int
    num_trees: int
    max_bins: int = 20
    feature_subset: str = "sqrt"
    seed: int = 42
    # execution settings: node ids cached per row and larger node batches per pass
    # make deep trees faster without changing the fitted model
    cache_node_ids: bool = True
    max_memory_mb: int = 512


# Presets for the two targets.
SEX_FOREST = ForestParams("gini", 10, 30)
SEX_FOREST_DEEP = ForestParams("entropy", 15, 80)
AGE_FOREST = ForestParams("entropy", 15, 100)

# Oversampling factors per class (missing class: dropped when the map is
# restrictive, see ``restrict``). Sex keeps 1 once and 2 twice; age keeps
# band 0 nine times.
SEX_OVERSAMPLE = {1: 1, 2: 2}
AGE_OVERSAMPLE_BAND0 = {0: 9, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}
AGE_KEEP_ALL = {b: 1 for b in range(8)}

# Payment features that products without payments emit as 0.
PAYMENT_TRAITS = (
    "max_paytime_interval", "total_paytime_interval", "user_payfrequency",
    "user_paytype", "user_payactive", "userisrepay", "userismotion", "user_payvariety",
)


@dataclass(frozen=True)
class TenantConfig:
    """Everything that differs between products."""

    name: str
    feature_set: str = "wide"
    masked: tuple[str, ...] = ()
    profile_key: str = "uid"
    output_key: str = "uid"
    tag: tuple[str, ...] | None = None
    reject_future_birth_years: bool = True
    labels_when_scoring: bool = True
    expire_results: bool = True
    clean_after_export: bool = True
    sex_forest: ForestParams = SEX_FOREST
    age_forest: ForestParams = AGE_FOREST
    sex_oversample: dict = field(default_factory=lambda: dict(SEX_OVERSAMPLE))
    age_oversample: dict = field(default_factory=lambda: dict(AGE_OVERSAMPLE_BAND0))
    zone: str = "UTC"
    registration_zone: str = "+08:00"
    compat: bool = False
    scaler: str = "l1"

    @property
    def spec(self) -> FeatureSpec:
        return SPECS[self.feature_set]

    def with_(self, **kw) -> "TenantConfig":
        return replace(self, **kw)


# Presets named for what they change; ``tenant_config(name, **preset)`` applies one.
NO_PAYMENTS = {"masked": PAYMENT_TRAITS}
NO_WEEKLY_AVERAGES = {"masked": ("avg_pay_times_weekly", "avg_login_times_weekly")}
LOGIN_ONLY = {
    "feature_set": "login", "sex_forest": ForestParams("entropy", 15, 60), "expire_results": False,
    "clean_after_export": False,
}
NO_EXPORT_CLEANING = {"clean_after_export": False}
NO_REGISTRATIONS = {"labels_when_scoring": False}
DEVICE_KEYED = {"profile_key": "device_id", "output_key": "did"}
DEEP_SEX_FOREST = {"sex_forest": SEX_FOREST_DEEP}
MINMAX_SCALED = {"scaler": "minmax"}


def tenant_config(name: str, **overrides) -> TenantConfig:
    """Default settings for a product: wide features and its own name as constant tag.

    The login-only product ``fjord`` uses the 50-feature set and a deeper sex
    forest; ``borealis`` has a deeper sex forest too.
    """
    base = TenantConfig(name=name, tag=(name,))
    if name == "borealis":
        base = base.with_(**DEEP_SEX_FOREST)
    if name == "fjord":
        base = base.with_(feature_set="login", sex_forest=ForestParams("entropy", 15, 60))
    return base.with_(**overrides) if overrides else base
