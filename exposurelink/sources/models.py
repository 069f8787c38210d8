"""Save and load trained models alongside a schema's tables."""

from pyspark.ml import PipelineModel

from exposurelink.sources.store import Store


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save the model to a new directory, then point the view ``name`` at it, so a partial write is never loaded."""
    model_dir = store.new_folder(name)
    model.save(model_dir)
    escaped_path = model_dir.replace("\\", "\\\\").replace("'", "\\'")
    store.publish_view(name, f"SELECT '{escaped_path}' AS folder")


def load_model(store: Store, name: str) -> PipelineModel | None:
    """Load the latest model saved under ``name``, or return None if there is none."""
    return (
        PipelineModel.load(store.read(name).first()["folder"])
        if store.exists(name)
        else None
    )
