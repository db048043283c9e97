SELECT
    segment AS segmento,
    unplanned AS sin_asignar,
    total,
    unplanned_ratio AS fraccion_sin_asignar,
    planned AS asignados
FROM segment_coverage
WHERE unplanned > 0
