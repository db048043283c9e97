WITH seller_sheets AS (SELECT DISTINCT * FROM sheet_rows WHERE sheet = 'GESCOM')
SELECT 'staged' AS origin, * EXCLUDE (row_id, received_at) FROM sellers
UNION ALL BY NAME
SELECT
    'sheet' AS origin,
    source_file,
    line.row_no - 1 AS source_row,
    line.cells[list_position(head.cells, 'Código vendedor')] AS seller_code,
    line.cells[list_position(head.cells, 'Nombre')] AS seller_name,
    line.cells[list_position(head.cells, 'Agencia')] AS agency,
    line.cells[list_position(head.cells, 'Municipio')] AS town,
    line.cells[list_position(head.cells, 'Contrato')] AS contract_type,
    line.cells[list_position(head.cells, 'Horas')] AS weekly_hours,
    line.cells[list_position(head.cells, 'Alta')] AS hired_on,
    line.cells[list_position(head.cells, 'Situación')] AS seller_status,
    line.cells[list_position(head.cells, 'Movilidad')] AS can_travel,
    line.cells[list_position(head.cells, 'Notas')] AS notes,
    line.cells[list_position(head.cells, 'Talla')] AS garment_size
FROM seller_sheets AS line JOIN seller_sheets AS head USING (source_file)
WHERE line.row_no >= 1 AND head.row_no = 0
