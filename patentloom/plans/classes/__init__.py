"""Patent-by-class matrices and class comparisons between patents with and without a female inventor."""

from patentloom.plans.classes.contrasts import (
    class_contrast_extremes,
    class_contrast_trend,
    class_files_to_contrast,
    class_sex_contrast,
    class_yearly_contrast,
)
from patentloom.plans.classes.matrices import (
    class_matrix_build,
    class_matrix_dense,
    class_matrix_from_files,
)

__all__ = [
    "class_contrast_extremes",
    "class_contrast_trend",
    "class_files_to_contrast",
    "class_matrix_build",
    "class_matrix_dense",
    "class_matrix_from_files",
    "class_sex_contrast",
    "class_yearly_contrast",
]
