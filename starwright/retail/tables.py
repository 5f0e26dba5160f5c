"""Source table definitions for the retail warehouse: column order, data types and keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

ID = "bigint"
COUNT = "int"
TEXT = "string"
DATE = "date"
PRICE = "decimal(12,2)"
QUANTITY = "decimal(18,4)"
# A string such as 2024-03, staged as the first day of that month.
MONTH = "month"


@dataclass(frozen=True)
class SourceTable:
    """A source definition: either a typed database table or a file that is read as strings and cast in staging.

    ``parents`` maps each foreign key column to the source it references.
    """

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str]
    parents: Mapping[str, str] = field(default_factory=dict)
    is_file: bool = False
    required: bool = True

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def delivered_schema(self) -> StructType:
        """The input schema: the declared types for a database table, all strings for a file."""
        types = dict.fromkeys(self.types, "string") if self.is_file else self.types
        return StructType.fromDDL(
            ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        )

    @property
    def raw_name(self) -> str:
        """The name of the raw table that holds the unmodified source data."""
        return f"{'csv' if self.is_file else 'oltp'}_{self.name}"

    @property
    def staged_name(self) -> str:
        """The name of the staging model that holds the typed rows."""
        return f"stg_{self.raw_name}"

    @property
    def refused_name(self) -> str:
        """The name of the model that holds the file rows rejected in staging."""
        return f"refused_{self.raw_name}"


_SOURCE_TABLES = [
    SourceTable(
        "sucursal",
        key=("id_sucursal",),
        types={"id_sucursal": ID, "nombre": TEXT, "ciudad": TEXT, "departamento": TEXT},
    ),
    SourceTable(
        "categoria",
        key=("id_categoria",),
        types={"id_categoria": ID, "nombre": TEXT},
        required=False,
    ),
    SourceTable(
        "marca",
        key=("id_marca",),
        types={"id_marca": ID, "nombre": TEXT},
        required=False,
    ),
    SourceTable(
        "producto",
        key=("id_producto",),
        types={
            "id_producto": ID,
            "sku": TEXT,
            "nombre": TEXT,
            "id_categoria": ID,
            "id_marca": ID,
            "unidad_medida": TEXT,
            "costo_base": PRICE,
            "precio_lista": PRICE,
            "activo": "boolean",
        },
        parents={"id_categoria": "categoria", "id_marca": "marca"},
    ),
    SourceTable(
        "cliente",
        key=("id_cliente",),
        types={
            "id_cliente": ID,
            "nit": TEXT,
            "nombre": TEXT,
            "tipo_cliente": TEXT,
            "municipio": TEXT,
            "departamento": TEXT,
            "fecha_alta": DATE,
        },
    ),
    SourceTable(
        "venta",
        key=("id_venta",),
        types={
            "id_venta": ID,
            "fecha": DATE,
            "id_cliente": ID,
            "id_sucursal": ID,
            "canal": TEXT,
            "metodo_pago": TEXT,
            "estado": TEXT,
        },
        parents={"id_cliente": "cliente", "id_sucursal": "sucursal"},
    ),
    SourceTable(
        "venta_detalle",
        key=("id_detalle",),
        types={
            "id_detalle": ID,
            "id_venta": ID,
            "id_producto": ID,
            "cantidad": COUNT,
            "precio_unitario": PRICE,
            "descuento": "decimal(5,4)",
            "subtotal": "decimal(14,2)",
        },
        parents={"id_venta": "venta", "id_producto": "producto"},
    ),
    SourceTable(
        "inventario_bodega",
        key=("fecha_corte", "id_sucursal", "id_producto", "lote"),
        types={
            "fecha_corte": DATE,
            "id_sucursal": ID,
            "id_producto": ID,
            "stock_disponible": QUANTITY,
            "stock_minimo": QUANTITY,
            "stock_maximo": QUANTITY,
            "lote": TEXT,
            "fecha_vencimiento": DATE,
        },
        parents={"id_sucursal": "sucursal", "id_producto": "producto"},
        is_file=True,
    ),
    SourceTable(
        "devoluciones",
        key=("id_devolucion",),
        types={
            "id_devolucion": ID,
            "fecha": DATE,
            "id_venta": ID,
            "id_producto": ID,
            "cantidad": QUANTITY,
            "motivo": TEXT,
        },
        parents={"id_venta": "venta", "id_producto": "producto"},
        is_file=True,
    ),
    SourceTable(
        "metas_ventas",
        key=("periodo", "id_sucursal"),
        types={
            "periodo": MONTH,
            "id_sucursal": ID,
            "meta_ventas": QUANTITY,
            "meta_unidades": QUANTITY,
        },
        parents={"id_sucursal": "sucursal"},
        is_file=True,
    ),
    SourceTable(
        "promociones",
        key=("id_promocion",),
        types={
            "id_promocion": ID,
            "nombre": TEXT,
            "fecha_inicio": DATE,
            "fecha_fin": DATE,
            "id_categoria": ID,
            "porcentaje_descuento": QUANTITY,
        },
        parents={"id_categoria": "categoria"},
        is_file=True,
        required=False,
    ),
    SourceTable(
        "proveedores_precios",
        key=("id_proveedor", "id_producto", "fecha_vigencia"),
        types={
            "id_proveedor": ID,
            "proveedor": TEXT,
            "id_producto": ID,
            "costo_proveedor": QUANTITY,
            "plazo_dias": COUNT,
            "fecha_vigencia": DATE,
        },
        parents={"id_producto": "producto"},
        is_file=True,
        required=False,
    ),
]

SOURCES = {table.name: table for table in _SOURCE_TABLES}
REQUIRED = [table.name for table in _SOURCE_TABLES if table.required]
DATABASE_TABLES = [name for name in REQUIRED if not SOURCES[name].is_file]
FILES = [name for name in REQUIRED if SOURCES[name].is_file]
